"""Reports on the star schema.

Each report has two entry points: one takes DataFrames, and the other takes a Spark session and a directory containing
either a built warehouse or raw extracts. Window functions run on rows pre-aggregated by day, week or month, so window
partition size is bounded by the date range. All other ordered computations use `tillhouse.operators.running`.
"""
