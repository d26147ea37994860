"""Load raw articles, customers and purchases into the three staging tables, and write reports and ledger entries."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import greatest, lit

from tillhouse.operators.batches import BATCH_SIZE, Batches
from tillhouse.operators.constraints import (
    ConstraintError,
    enforce_column_constraints,
    build_length_rules,
)
from tillhouse.operators.profiles import audit_batches, audit_records, merge_audits
from tillhouse.operators.rows import (
    MissingColumnError,
    union_with_labels,
    stamp_load_time,
)
from tillhouse.plans.amendment_log import AMENDMENT_LOG_BY_TABLE
from tillhouse.plans.cleaning import (
    clean_articles,
    clean_customers,
    clean_lines,
    get_rejected_lines,
    resolve_target_table,
)
from tillhouse.quality.checks import enforce_limits
from tillhouse.quality.profiles import PROFILED_LINE_COLUMNS
from tillhouse.quality.reports import CHINESE, ReportLabels, Reports
from tillhouse.scratch import Materializer, checkpoint, temporary_tables
from tillhouse.session import run_concurrently
from tillhouse.sources.csv import scan_csv_strings
from tillhouse.sources.extracts import (
    SOURCE_COLUMNS,
    read_validated_extract,
    read_purchases,
    read_sources,
)
from tillhouse.sources.ledger import COUNTS, Ledger
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import (
    ARTICLE_COLUMNS,
    CUSTOMER_COLUMNS,
    INCREMENTAL_PURCHASE_TABLES,
    ORIGIN_COLUMNS,
    REJECTED_TRANSACTIONS,
    STAGING_TABLES,
    STG_ARTICLES,
    STG_CUSTOMERS,
    STG_TRANSACTIONS,
    Table,
)

logger = logging.getLogger(__name__)

# A path (file, folder or glob) to CSV with a header row, or a raw DataFrame that already has `src_ord`.
Source = str | DataFrame


class Sources(NamedTuple):
    """The three inputs of a full load."""

    articles: Source
    customers: Source
    transactions: Source

    @classmethod
    def from_extracts(cls, spark: SparkSession, folder: str) -> Sources:
        return cls(*read_sources(spark, folder).values())


@dataclass(frozen=True)
class LoadSettings:
    """Load configuration. Set `load_time` to use a fixed load timestamp.

    With `strict`, oversized strings, out-of-range numbers and malformed CSV records raise errors.
    """

    batch_size: int = BATCH_SIZE
    strict: bool = False
    labels: ReportLabels = CHINESE
    load_time: datetime | None = None


DEFAULT_LOAD_SETTINGS = LoadSettings()


def read_validated_source(
    spark: SparkSession,
    name: str,
    source: Source,
    strict: bool,
    materializer: Materializer,
) -> DataFrame:
    """Validate the named source against its target table, and return `src_ord` and its string columns.

    Headers are case-insensitive, and a missing column raises an error. CSV is parsed once and stored by `materializer`.
    """
    columns = SOURCE_COLUMNS[name]
    raw = (
        source
        if isinstance(source, DataFrame)
        else _read_csv(spark, name, source, strict, materializer)
    )
    if missing := {"src_ord", *columns} - {column.lower() for column in raw.columns}:
        raise MissingColumnError(f"The source lacks {', '.join(sorted(missing))}")
    raw = raw.select(
        "src_ord",
        *columns,
        *(ORIGIN_COLUMNS if set(ORIGIN_COLUMNS) <= set(raw.columns) else []),
    )
    length_checks = {
        "raw_articles": lambda: enforce_column_constraints(
            clean_articles(raw), STG_ARTICLES
        ),
        "raw_customers": lambda: enforce_column_constraints(
            clean_customers(raw), STG_CUSTOMERS
        ),
        "raw_transactions": lambda: _log_length_violations(raw),
    }
    if strict:
        enforce_limits(name, raw)
    else:
        length_checks[name]()
    return raw


def read_validated_sources(
    spark: SparkSession, sources: Sources, strict: bool, materializer: Materializer
) -> Sources:
    """Read and validate all three sources concurrently, so that writes can be deferred until all have passed.

    Raises a single `ConstraintError` listing the violations from every source.
    """

    def validate_source(name: str, source: Source) -> DataFrame | ConstraintError:
        try:
            return read_validated_source(spark, name, source, strict, materializer)
        except ConstraintError as error:
            return error

    results = run_concurrently(
        spark,
        *(partial(validate_source, *args) for args in zip(SOURCE_COLUMNS, sources)),
    )
    if errors := [
        str(result) for result in results if isinstance(result, ConstraintError)
    ]:
        raise ConstraintError("; ".join(errors))
    return Sources(*results)


def _read_csv(
    spark: SparkSession, name: str, path: str, strict: bool, materializer: Materializer
) -> DataFrame:
    """Read a CSV source as strings, raising on malformed records in strict mode.

    Only articles have multiline text fields. A purchase line with an unclosed quote is quarantined intact.
    """
    dialect = {
        "line_breaks": name == "raw_articles",
        "keep_unclosed_whole": name == "raw_transactions",
    }
    df = scan_csv_strings(
        spark,
        path,
        SOURCE_COLUMNS[name],
        ignore_case=True,
        store=materializer,
        **dialect,
    ).rows
    if strict and (
        malformed := df.filter("malformed").select("file_name", "record_no").first()
    ):
        raise ConstraintError(
            f"{malformed.file_name}: record {malformed.record_no} is malformed"
        )
    return df


def load_articles(
    warehouse: Warehouse, source: Source, settings: LoadSettings = DEFAULT_LOAD_SETTINGS
) -> DataFrame:
    """Overwrite `stg_articles` and its report, and return the load's audit row."""
    with temporary_tables(warehouse.spark) as materializer:
        raw = read_validated_source(
            warehouse.spark, "raw_articles", source, settings.strict, materializer
        )
        return _store_records(
            warehouse, STG_ARTICLES, clean_articles(raw), ARTICLE_COLUMNS, settings
        )


def load_customers(
    warehouse: Warehouse, source: Source, settings: LoadSettings = DEFAULT_LOAD_SETTINGS
) -> DataFrame:
    """Overwrite `stg_customers` and its report, and return the load's audit row."""
    with temporary_tables(warehouse.spark) as materializer:
        raw = read_validated_source(
            warehouse.spark, "raw_customers", source, settings.strict, materializer
        )
        return _store_records(
            warehouse, STG_CUSTOMERS, clean_customers(raw), CUSTOMER_COLUMNS, settings
        )


def _store_records(
    warehouse: Warehouse,
    table: Table,
    staged_df: DataFrame,
    columns: list[str],
    settings: LoadSettings,
) -> DataFrame:
    """Overwrite a staging table and its report, and return the audit row.

    The amendment log is truncated because a full extract supersedes all earlier amendments.
    """
    warehouse.replace(
        resolve_target_table(table, staged_df),
        stamp_load_time(staged_df, settings.load_time),
    )
    warehouse.truncate(AMENDMENT_LOG_BY_TABLE[table].table)
    stored_df = warehouse.read(table)
    Reports(warehouse, settings.labels).write_records(
        table.name.removeprefix("stg_"), stored_df, columns
    )
    logger.info("Loaded %s", table.name)
    return audit_records(stored_df, columns)


def _log_length_violations(raw: DataFrame) -> None:
    """Log length violations in the lines to be staged. Only lines with oversized raw values need cleaning first."""
    exceeds_max_length = greatest(
        *(rule.broken for rule in build_length_rules(STG_TRANSACTIONS))
    )
    enforce_column_constraints(
        clean_lines(raw.filter(exceeds_max_length)), STG_TRANSACTIONS
    )


def with_lineage(
    lines: DataFrame,
    batches: Batches,
    load_time: datetime | None = None,
    raw: bool = False,
) -> DataFrame:
    """Add `batch_id`, `row_num_in_batch` and `load_time` to the lines. If `raw` is set, also clean them per batch."""
    return stamp_load_time(
        batches.number(lines, clean_lines if raw else None), load_time
    )


def assign_single_commit_partition(lines: DataFrame) -> DataFrame:
    """Assign all staged lines to the partition starting at batch 1, as in a single-commit load."""
    return lines.withColumn(STG_TRANSACTIONS.partition, lit(1))


def store_staged_lines(
    warehouse: Warehouse,
    raw: DataFrame,
    batches: Batches,
    load_time: datetime | None = None,
) -> None:
    """Overwrite `stg_transactions` with the complete lines from `raw`, cleaned and with lineage columns."""

    def write_staging(numbered_df: DataFrame) -> DataFrame:
        warehouse.replace(
            resolve_target_table(STG_TRANSACTIONS, raw),
            assign_single_commit_partition(stamp_load_time(numbered_df, load_time)),
        )
        return warehouse.read(STG_TRANSACTIONS)

    batches.store_numbered(clean_lines(raw), write_staging)


def load_transactions(
    warehouse: Warehouse,
    source: Source,
    settings: LoadSettings = DEFAULT_LOAD_SETTINGS,
    run_id: int | None = None,
) -> DataFrame:
    """Overwrite `stg_transactions`, its quarantine table and reports, record the run, and return its audit row.

    The source is the full purchase history, so lines from incremental loads are cleared as well. Reports and ledger
    entries are computed from the stored data, so they are written last.
    """
    warehouse = warehouse.in_small_splits()
    with temporary_tables(warehouse.spark, compact=True) as materializer:
        raw = read_validated_source(
            warehouse.spark, "raw_transactions", source, settings.strict, materializer
        )
        return _store_lines(warehouse, raw, settings, run_id)


def _store_lines(
    warehouse: Warehouse, raw: DataFrame, settings: LoadSettings, run_id: int | None
) -> DataFrame:
    spark = warehouse.spark
    ledger = Ledger(warehouse)
    batches = Batches.of(raw, settings.batch_size)
    run_concurrently(
        spark,
        lambda: store_staged_lines(warehouse, raw, batches, settings.load_time),
        lambda: warehouse.replace(
            resolve_target_table(REJECTED_TRANSACTIONS, raw), get_rejected_lines(raw)
        ),
        lambda: warehouse.truncate(*INCREMENTAL_PURCHASE_TABLES),
    )
    audits = checkpoint(
        audit_batches(batches, warehouse.read(STG_TRANSACTIONS), PROFILED_LINE_COLUMNS)
    )
    run_concurrently(
        spark,
        lambda: Reports(warehouse, settings.labels).write_batches(audits),
        lambda: ledger.append(audits, run_id or ledger.next_run()),
    )
    logger.info("Loaded %s", STG_TRANSACTIONS.name)
    return merge_audits(audits, PROFILED_LINE_COLUMNS)


def load_staging(
    warehouse: Warehouse,
    sources: Sources,
    settings: LoadSettings = DEFAULT_LOAD_SETTINGS,
    run_id: int | None = None,
) -> DataFrame:
    """Overwrite all three staging tables. If any source fails validation, nothing is written.

    Returns `table_name`, `raw_count`, `clean_count`, `removed_count` and `null_cells` for each table.
    """
    warehouse = warehouse.in_small_splits()
    with temporary_tables(warehouse.spark, compact=True) as materializer:
        articles, customers, lines = read_validated_sources(
            warehouse.spark, sources, settings.strict, materializer
        )
        audits = run_concurrently(
            warehouse.spark,
            lambda: _store_records(
                warehouse,
                STG_ARTICLES,
                clean_articles(articles),
                ARTICLE_COLUMNS,
                settings,
            ),
            lambda: _store_records(
                warehouse,
                STG_CUSTOMERS,
                clean_customers(customers),
                CUSTOMER_COLUMNS,
                settings,
            ),
            lambda: _store_lines(warehouse, lines, settings, run_id),
        )
    summary = union_with_labels(
        "table_name",
        {table.name: audit for table, audit in zip(STAGING_TABLES, audits)},
    )
    return summary.selectExpr(
        "table_name",
        *COUNTS,
        "aggregate(null_counts, 0L, (a, b) -> a + b) AS null_cells",
    )


def build_staged_lines(
    raw: DataFrame, settings: LoadSettings = DEFAULT_LOAD_SETTINGS
) -> DataFrame:
    """Transform raw purchase lines into `stg_transactions` rows."""
    return with_lineage(
        clean_lines(raw), Batches.of(raw, settings.batch_size), settings.load_time
    )


def stage_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Load the article extract, and return the staging table: every record, with all 25 columns cleaned."""
    warehouse = Warehouse.temporary(spark)
    load_articles(warehouse, read_validated_extract(spark, folder, "raw_articles"))
    return warehouse.read(STG_ARTICLES)


def stage_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Load the customer extract, and return the staging table: every record, cleaned, with a numeric age."""
    warehouse = Warehouse.temporary(spark)
    load_customers(warehouse, read_validated_extract(spark, folder, "raw_customers"))
    return warehouse.read(STG_CUSTOMERS)


def stage_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Load the purchase extract, and return the staging table: complete, typed lines with lineage columns."""
    warehouse = Warehouse.temporary(spark)
    load_transactions(
        warehouse, read_validated_extract(spark, folder, "raw_transactions")
    )
    return warehouse.read(STG_TRANSACTIONS).drop(STG_TRANSACTIONS.partition)


def rejected_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine and return rejected purchase lines, with their raw values and all rejection reasons, for repair."""
    warehouse = Warehouse.temporary(spark)
    warehouse.replace(
        REJECTED_TRANSACTIONS, get_rejected_lines(read_purchases(spark, folder))
    )
    return warehouse.read(REJECTED_TRANSACTIONS)
