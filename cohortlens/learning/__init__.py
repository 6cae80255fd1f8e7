"""Fit many models at once from statistics that Spark aggregates over the training rows."""
