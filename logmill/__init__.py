"""Validate, clean, merge, publish and analyse application logs with PySpark."""

__version__ = "0.1.0"
