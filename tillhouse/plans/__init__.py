"""Warehouse jobs: staging, star schema, marts, export, and incremental updates between full refreshes.

Functions that take `(spark, folder)` run a job on that folder's Parquet extracts in a temporary warehouse and return
the stored output. The others take a `Warehouse` and DataFrames, and are the entry points for scheduled runs.
"""
