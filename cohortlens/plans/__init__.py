"""Batch jobs. Each takes a SparkSession and an input directory and returns its main result.

Jobs that also write tables or models take an ``output_dir``, which defaults to a new directory
under ``spark.checkpoint.dir``.
"""
