"""Batch and streaming analytics for market ticks and social feeds on Apache Spark."""

__version__ = "0.1.0"
