"""Analytics, audits and data loads for a two-sided marketplace, built on PySpark."""

__version__ = "0.1.0"
