"""Physical layout of the fact table, enabling data skipping on date, month, customer, article and channel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from tillhouse.functions import month_key, total_amount
from tillhouse.functions.ids import pack_id, unpack_id
from tillhouse.operators.rows import create_empty_df, union_all
from tillhouse.plans.model import open_model
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import FACT_TRANSACTIONS, TOTAL_AMOUNT, Field, Table

LOOKUP_COLUMNS = [
    "transaction_date",
    "transaction_ym",
    "customer_id",
    "article_id",
    "sales_channel_id",
]

# Each customer appears in few row groups, so a Bloom filter skips most of them. Filters are sized per row group.
FACT_WRITE_OPTIONS = {
    "parquet.bloom.filter.enabled#customer_id": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.block.size": str(32 << 20),
}
# Below this average row count per file, compaction is worth the cost of a shuffle.
SMALL_FILE_ROWS = 20_000

_FACT_COLUMN_TYPES = {field.name: field.type for field in FACT_TRANSACTIONS.fields}
_LOOKUP_RESULTS = Table(
    "lookups",
    (
        Field("column_name"),
        Field("probe"),
        Field("lookup_value"),
        Field("row_count", "bigint"),
        TOTAL_AMOUNT,
    ),
)


def has_large_files(stored: DataFrame) -> bool:
    """Return whether the input files are large enough on average to be rewritten without compaction."""
    return stored.count() > SMALL_FILE_ROWS * len(stored.inputFiles())


def apply_fact_layout(fact: DataFrame, in_place: bool = False) -> DataFrame:
    """Rebalance and sort fact rows for writing with `FACT_WRITE_OPTIONS`.

    The table is partitioned by month; rebalancing splits large months across tasks and coalesces small ones. Each
    file is sorted by channel, then article, so Parquet page statistics can skip other channels and articles.

    Set `in_place` to skip rebalancing when the rows are read from large files that each contain a single month.
    """
    if not in_place:
        rebalanced_df = fact.withColumn("customer_id", pack_id("customer_id")).hint(
            "rebalance", "transaction_ym"
        )
        fact = rebalanced_df.withColumn("customer_id", unpack_id("customer_id"))
    return fact.sortWithinPartitions(
        "transaction_ym", "sales_channel_id", "article_id", "transaction_date"
    )


def find_purchases(fact: DataFrame, column: str, value: str) -> DataFrame:
    """Return fact rows where `column` equals `value` cast to its type. Date lookups scan only that month's partition."""
    typed_value = lit(value).cast(_FACT_COLUMN_TYPES[column])
    matched_df = fact.filter(col(column) == typed_value)
    return (
        matched_df.filter(col("transaction_ym") == month_key(typed_value))
        if column == "transaction_date"
        else matched_df
    )


def get_frequency_extremes(fact: DataFrame) -> DataFrame:
    """Return the `commonest` and `rarest` value of each lookup column as strings, breaking ties by smallest value."""

    def first_value_by(sort_key: Column) -> Column:
        # Dates and months sort correctly as strings; only the channel needs a numeric tiebreaker.
        numeric_tiebreaker = when(
            col("column_name") == "sales_channel_id", col("value").try_cast("int")
        )
        return F.min(struct(sort_key, numeric_tiebreaker, "value")).getField("value")

    values_df = fact.selectExpr(
        *(f"string({name}) AS {name}" for name in LOOKUP_COLUMNS)
    )
    counts_df = (
        values_df.unpivot([], LOOKUP_COLUMNS, "column_name", "value")
        .dropna()
        .groupBy("column_name", "value")
        .count()
    )
    frequency = col("count")
    return counts_df.groupBy("column_name").agg(
        first_value_by(-frequency).alias("commonest"),
        first_value_by(frequency).alias("rarest"),
    )


def run_probe_lookups(fact: DataFrame) -> DataFrame:
    """Return the row count and sales total for each lookup column's most and least frequent value (ten lookups)."""
    result_dfs = [
        find_purchases(fact, extremes.column_name, extremes[probe]).agg(
            lit(extremes.column_name).alias("column_name"),
            lit(probe).alias("probe"),
            lit(extremes[probe]).alias("lookup_value"),
            count("*").alias("row_count"),
            total_amount().alias("total_sales_amount"),
        )
        for extremes in get_frequency_extremes(fact).collect()
        for probe in ("commonest", "rarest")
    ]
    return union_all([create_empty_df(fact.sparkSession, _LOOKUP_RESULTS), *result_dfs])


def layout_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Write the fact table optimized for lookups, then query each lookup column's most and least frequent value."""
    warehouse = Warehouse.temporary(spark)
    warehouse.replace(
        FACT_TRANSACTIONS,
        apply_fact_layout(open_model(spark, folder).fact),
        FACT_WRITE_OPTIONS,
    )
    return run_probe_lookups(warehouse.read(FACT_TRANSACTIONS))
