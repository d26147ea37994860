"""Post-load maintenance: repair quarantined lines and compact small files left by incremental loads."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, regexp_replace

from tillhouse.functions import coerce_date, normalize_string
from tillhouse.plans.build import create_temp_warehouse
from tillhouse.plans.cleaning import clean_lines
from tillhouse.plans.feed import apply_feed
from tillhouse.plans.layout import FACT_WRITE_OPTIONS, apply_fact_layout
from tillhouse.plans.marts import sales_aggregates
from tillhouse.plans.model import StoredModel
from tillhouse.plans.staging import rejected_transactions
from tillhouse.plans.star import to_fact_rows
from tillhouse.sources.extracts import read_validated_extract
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import FACT_TRANSACTIONS, STG_TRANSACTIONS

logger = logging.getLogger(__name__)

# Date formats used by point-of-sale systems in other locales.
OTHER_DATE_FORMATS = ("dd/MM/yyyy", "yyyy/MM/dd")
SMALL_FILE_BYTES = 8 << 20


def repair_quarantined_lines(
    rejected_df: DataFrame, date_formats: Sequence[str] = OTHER_DATE_FORMATS
) -> DataFrame:
    """Return the quarantined lines that are valid when parsed with alternative date formats and decimal commas.

    Both formats are ambiguous, so a regular load never infers them. The lines retain their rejection `reasons` so
    that someone familiar with the source can review and approve them.
    """
    repaired_columns = {
        "t_dat": coerce_date("t_dat", date_formats).cast("string"),
        "price": regexp_replace(
            normalize_string("price"), r"\A([+-]?[0-9]+),([0-9]+)\z", "$1.$2"
        ),
    }
    return clean_lines(rejected_df.withColumns(repaired_columns))


def compact_fact(warehouse: Warehouse, max_small_files: int = 8) -> list[str]:
    """Compact fact partitions with more than `max_small_files` small files, and return their months.

    Each incremental load appends a file to every month with late-arriving lines, which slows lookups. Partitions are
    rebuilt from staging, so the next incremental load restores any data lost to a partial failure.
    """
    fact = warehouse.read(FACT_TRANSACTIONS)
    small_file_rows = fact.filter(col("_metadata.file_size") < SMALL_FILE_BYTES)
    file_counts = small_file_rows.groupBy("transaction_ym").agg(
        count_distinct("_metadata.file_path").alias("files")
    )
    months = sorted(
        row.transaction_ym
        for row in file_counts.filter(col("files") > max_small_files).collect()
    )
    if months:
        fact_rows = to_fact_rows(StoredModel(warehouse).staged_lines_of(months))
        warehouse.replace_partitions(
            FACT_TRANSACTIONS, apply_fact_layout(fact_rows), FACT_WRITE_OPTIONS
        )
    logger.info("Fact months compacted: %s", months)
    return months


def repair_rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the purchase lines rejected only for a regional date format or decimal comma, cleaned for staging."""
    return repair_quarantined_lines(rejected_transactions(spark, folder))


def compact_fact_months(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the feed to a stored fact table, compact the resulting small files, and return monthly totals."""
    warehouse = create_temp_warehouse(
        spark, folder, (STG_TRANSACTIONS, FACT_TRANSACTIONS)
    )
    apply_feed(warehouse, read_validated_extract(spark, folder, "transaction_feed"))
    is_compacted = (
        col("transaction_ym")
        .isin(compact_fact(warehouse, max_small_files=1))
        .alias("compacted")
    )
    return (
        warehouse.read(FACT_TRANSACTIONS)
        .groupBy("transaction_ym", is_compacted)
        .agg(*sales_aggregates())
    )
