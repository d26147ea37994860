"""Tillhouse: a retail sales warehouse on PySpark.

It cleans article, customer and purchase extracts, reports on data quality, builds a star schema with monthly
marts, updates them incrementally as new data arrives, and publishes them. See README.md for an overview.
"""

__version__ = "0.1.0"
