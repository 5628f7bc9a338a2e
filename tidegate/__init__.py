"""Batch and streaming time-windowed analytics on event feeds, built on PySpark."""

__version__ = "0.1.0"
