"""Command-line interface. Run with `python -m tillhouse COMMAND ...` or through spark-submit."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.catalog import REPORTS
from tillhouse.operators.batches import BATCH_SIZE
from tillhouse.plans.amendments import merge_articles, merge_customers
from tillhouse.plans.build import rebuild
from tillhouse.plans.database import export_database, load_database
from tillhouse.plans.deliveries import salvage_delivery
from tillhouse.plans.erasure import erase
from tillhouse.plans.export import publish
from tillhouse.plans.export_changes import diff_exports
from tillhouse.plans.feed import apply_feed, sync_fact_with_staging, refresh_stale_marts
from tillhouse.plans.refresh import STEPS, describe_export, refresh
from tillhouse.plans.repairs import compact_fact
from tillhouse.plans.resumable import ResumableLoad, describe_batches
from tillhouse.plans.staging import LoadSettings, Sources, load_staging
from tillhouse.quality.consistency import reconcile
from tillhouse.quality.reports import CHINESE, ENGLISH
from tillhouse.session import start_session, with_small_splits
from tillhouse.sources.database import Database
from tillhouse.sources.extracts import read_validated_extract
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.ingest import ingest_purchases
from tillhouse.streaming.landing import run_available_now, read_csv_purchase_stream
from tillhouse.tables import FACT_TRANSACTIONS

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], DataFrame | None]

_LABELS = {"zh": CHINESE, "en": ENGLISH}
_MAX_DISPLAY_ROWS = 40


def _sources_from_args(args: Arguments) -> Sources:
    return Sources(args.articles, args.customers, args.transactions)


def _settings_from_args(args: Arguments) -> LoadSettings:
    return LoadSettings(args.batch_size, args.strict, _LABELS[args.labels])


def _stage(spark: SparkSession, args: Arguments) -> DataFrame:
    """Reload the three staging tables from CSV, and write the QA reports and ledger."""
    return load_staging(
        Warehouse(spark, args.warehouse),
        _sources_from_args(args),
        _settings_from_args(args),
    )


def _salvage(spark: SparkSession, args: Arguments) -> DataFrame:
    """Stage valid records from corrupt article and purchase CSV files, and report the rejects per file."""
    return salvage_delivery(
        Warehouse(spark, args.warehouse),
        args.articles,
        args.transactions,
        _settings_from_args(args),
    )


def _resume(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load purchases in batches; rerun with the same run ID to resume an interrupted load."""
    warehouse = Warehouse(spark, args.warehouse)
    ResumableLoad(
        warehouse, args.transactions, args.run_id, _settings_from_args(args)
    ).finish()
    return describe_batches(warehouse, args.run_id).orderBy("batch_id")


def _build(spark: SparkSession, args: Arguments) -> DataFrame:
    """Rebuild the dimension, fact and mart tables from staging, and validate them."""
    report = rebuild(Warehouse(spark, args.warehouse), args.strict)
    report.preview.show()
    return report.totals


def _export(spark: SparkSession, args: Arguments) -> DataFrame:
    """Export the dimension, fact and mart tables as Parquet."""
    return publish(Warehouse(spark, args.warehouse), args.exports)


def _diff(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write the rows that differ between two exports, and count them per table and month."""
    return diff_exports(spark, args.old, args.new, args.changes).orderBy(
        "table_name", "transaction_ym"
    )


def _erase(spark: SparkSession, args: Arguments) -> DataFrame:
    """Erase the customers listed in a Parquet table of `customer_id`s from the warehouse and its export."""
    return erase(
        Warehouse(spark, args.warehouse), spark.read.parquet(args.ids), args.exports
    )


def _refresh(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run the stage, build and export steps, resuming the previous run if it was interrupted."""
    warehouse = Warehouse(spark, args.warehouse)
    resume = not args.start_over
    refresh(
        warehouse,
        _sources_from_args(args),
        args.exports,
        _settings_from_args(args),
        stop_after=args.stop_after,
        resume=resume,
    )
    return (
        describe_export(spark, args.exports).orderBy("transaction_ym")
        if args.stop_after == STEPS[-1]
        else None
    )


def _update(spark: SparkSession, args: Arguments) -> DataFrame:
    """Apply one extract from a landing directory (purchases or dimension updates), then refresh stale marts."""
    warehouse = Warehouse(spark, args.warehouse)
    extract_df = read_validated_extract(spark, args.landing, args.extract)
    if args.extract == "transaction_feed":
        apply_feed(warehouse, extract_df)
        refresh_stale_marts(warehouse)
        return _reconcile(spark, args)
    merge = merge_customers if args.extract == "customer_updates" else merge_articles
    outcomes_df = merge(warehouse, extract_df)
    refresh_stale_marts(warehouse)
    return outcomes_df.groupBy("outcome").count()


def _ingest(spark: SparkSession, args: Arguments) -> DataFrame:
    """Incrementally stage new purchase CSV files in micro-batches, then update the fact table and marts."""
    warehouse = Warehouse(spark, args.warehouse)
    stream_df = read_csv_purchase_stream(
        with_small_splits(spark), args.landing, args.files_per_batch
    )
    run_available_now(ingest_purchases(warehouse, stream_df))
    sync_fact_with_staging(warehouse)
    refresh_stale_marts(warehouse)
    return _reconcile(spark, args)


def _reconcile(spark: SparkSession, args: Arguments) -> DataFrame:
    """Reconcile each stored mart against the fact table, and count its balanced, stale and missing months."""
    warehouse = Warehouse(spark, args.warehouse)
    return (
        reconcile(warehouse, warehouse.read(FACT_TRANSACTIONS))
        .groupBy("mart_name", "status")
        .count()
    )


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Compact the monthly fact partitions that have accumulated many small files from incremental loads."""
    compact_fact(Warehouse(spark, args.warehouse))


def _load_database(spark: SparkSession, args: Arguments) -> None:
    """Clean the three CSV sources and load them into a relational database's staging tables."""
    print(
        load_database(
            Database(spark, args.url, schema=args.schema),
            _sources_from_args(args),
            _settings_from_args(args),
        )
    )


def _export_database(spark: SparkSession, args: Arguments) -> DataFrame:
    """Export a relational database's dimension, fact and mart tables as Parquet."""
    return export_database(Database(spark, args.url, schema=args.schema), args.exports)


def _report(spark: SparkSession, args: Arguments) -> DataFrame | None:
    """Run a report on a warehouse or a directory of raw extracts; show the first rows or save the full result."""
    result_df = REPORTS[args.name](spark, args.folder)
    return result_df.write.parquet(args.output) if args.output else result_df


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="A retail sales warehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    sources = ["articles", "customers", "transactions"]

    def add_command(
        name: str,
        handler: Command,
        *paths: str,
        load_options: bool = False,
        **kwargs: str,
    ) -> argparse.ArgumentParser:
        formatter = argparse.RawDescriptionHelpFormatter
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=formatter,
            **kwargs,
        )
        subparser.set_defaults(run=handler)
        for path in paths:
            subparser.add_argument(f"--{path}", required=True)
        if load_options:
            subparser.add_argument(
                "--batch-size",
                type=int,
                default=BATCH_SIZE,
                help="raw purchase rows per batch",
            )
            subparser.add_argument(
                "--labels",
                choices=_LABELS,
                default="zh",
                help="language of the QA reports",
            )
        if load_options or handler is _build:
            subparser.add_argument(
                "--strict",
                action="store_true",
                help="fail on malformed records or broken limits",
            )
        if "url" in paths:
            subparser.add_argument(
                "--schema", help="database schema that holds the tables"
            )
        return subparser

    add_command("stage", _stage, "warehouse", *sources, load_options=True)
    add_command(
        "salvage", _salvage, "warehouse", "articles", "transactions", load_options=True
    )
    resume_parser = add_command(
        "resume", _resume, "warehouse", "transactions", load_options=True
    )
    resume_parser.add_argument("--run-id", type=int, required=True)
    add_command("build", _build, "warehouse")
    add_command("export", _export, "warehouse", "exports")
    add_command("diff", _diff, "old", "new", "changes")
    add_command("erase", _erase, "warehouse", "ids", "exports")
    refresh_parser = add_command(
        "refresh", _refresh, "warehouse", *sources, "exports", load_options=True
    )
    refresh_parser.add_argument("--stop-after", choices=STEPS, default=STEPS[-1])
    refresh_parser.add_argument(
        "--start-over",
        action="store_true",
        help="begin a new run even if the last is unfinished",
    )
    update_parser = add_command("update", _update, "warehouse", "landing")
    update_parser.add_argument(
        "extract", choices=["transaction_feed", "customer_updates", "article_updates"]
    )
    ingest_parser = add_command("ingest", _ingest, "warehouse", "landing")
    ingest_parser.add_argument(
        "--files-per-batch",
        type=int,
        help="files that are committed together; by default all",
    )
    add_command("reconcile", _reconcile, "warehouse")
    add_command("compact", _compact, "warehouse")
    add_command("load-database", _load_database, "url", *sources, load_options=True)
    add_command("export-database", _export_database, "url", "exports")
    report_help = "\n".join(
        f"  {name}\n      {report.__doc__.splitlines()[0]}"
        for name, report in REPORTS.items()
    )
    report_parser = add_command(
        "report", _report, "folder", epilog=f"reports:\n{report_help}"
    )
    report_parser.add_argument("name", choices=REPORTS, metavar="NAME")
    report_parser.add_argument("--output", help="new Parquet folder for the result")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    result_df = args.run(spark or start_session(), args)
    if result_df is not None:
        result_df.show(_MAX_DISPLAY_ROWS, truncate=False)
