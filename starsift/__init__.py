"""Batch and streaming analytics for business reviews, built on Apache Spark."""

__version__ = "0.1.0"
