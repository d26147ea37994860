"""Readers for raw landing extracts. Each is stored as `<name>.parquet`, with source values as unparsed strings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.rows import MissingColumnError
from tillhouse.tables import ARTICLE_COLUMNS, CUSTOMER_COLUMNS, LINE_COLUMNS

# String columns of the three extracts read by a full load.
SOURCE_COLUMNS = {
    "raw_articles": ARTICLE_COLUMNS,
    "raw_customers": CUSTOMER_COLUMNS,
    "raw_transactions": LINE_COLUMNS,
}


def _build_schema_ddl(metadata_ddl: str, string_columns: list[str]) -> str:
    return ", ".join([metadata_ddl, *(f"{name} string" for name in string_columns)])


SCHEMAS = {
    "raw_articles": _build_schema_ddl("src_ord bigint", ARTICLE_COLUMNS),
    "raw_customers": _build_schema_ddl("src_ord bigint", CUSTOMER_COLUMNS),
    "raw_transactions": _build_schema_ddl("src_ord bigint", LINE_COLUMNS),
    "article_updates": _build_schema_ddl("src_ord bigint", ARTICLE_COLUMNS),
    "customer_updates": _build_schema_ddl(
        "src_ord bigint, changed_at timestamp_ntz", CUSTOMER_COLUMNS
    ),
    "transaction_feed": _build_schema_ddl(
        "line_id bigint, file_name string, closed_at timestamp_ntz", LINE_COLUMNS
    ),
}


def read_extract(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an extract from a landing folder using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def read_validated_extract(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an extract for loading. Raise on missing columns, which Spark would otherwise read as nulls."""
    df = read_extract(spark, folder, name)
    actual_columns = {
        column.lower()
        for column in spark.read.parquet(f"{folder}/{name}.parquet").columns
    }
    if missing_columns := [
        column for column in df.columns if column not in actual_columns
    ]:
        raise MissingColumnError(f"{name} lacks {', '.join(missing_columns)}")
    return df


def read_sources(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read and validate the three extracts of a full load, keyed by name."""
    return {
        name: read_validated_extract(spark, folder, name) for name in SOURCE_COLUMNS
    }


def read_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `raw_transactions` extract."""
    return read_extract(spark, folder, "raw_transactions")
