"""Readers and writers for raw extracts, CSV files, the Parquet warehouse, the ledger and relational databases."""
