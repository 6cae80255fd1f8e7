"""Structured Streaming jobs.

Each job processes the available input files and returns the table it maintains. Rerunning it with
the same ``output_dir`` resumes from its checkpoint.
"""
