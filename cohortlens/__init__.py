"""Placement-readiness analytics for student cohorts on Apache Spark."""

__version__ = "0.1.0"
