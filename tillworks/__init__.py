"""PySpark batch and streaming analytics for e-commerce transactions."""

__version__ = "0.1.0"
