"""Common interface for reports to access the star schema, whether stored or derived from raw extracts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.months import RetainedMonthRange
from tillhouse.operators.rows import union_all
from tillhouse.plans.cleaning import clean_articles, clean_customers, clean_lines
from tillhouse.plans.star import (
    build_article_dimension,
    build_customer_dimension,
    to_fact_rows,
    get_retained_range_from_raw,
)
from tillhouse.sources.extracts import read_extract, read_purchases
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import (
    DIM_ARTICLES,
    DIM_CUSTOMERS,
    FACT_TRANSACTIONS,
    LINE_COLUMNS,
    STG_ARRIVALS,
    STG_ARTICLES,
    STG_CUSTOMERS,
    STG_FEED,
    STG_TRANSACTIONS,
)


class ExtractModel:
    """Star schema derived on demand from a folder of raw extracts, without writing any tables."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @cached_property
    def staged_articles(self) -> DataFrame:
        return clean_articles(read_extract(self.spark, self.folder, "raw_articles"))

    @cached_property
    def staged_customers(self) -> DataFrame:
        return clean_customers(read_extract(self.spark, self.folder, "raw_customers"))

    @cached_property
    def staged_lines(self) -> DataFrame:
        return clean_lines(read_purchases(self.spark, self.folder)).select(
            *LINE_COLUMNS
        )

    @cached_property
    def kept(self) -> RetainedMonthRange:
        return get_retained_range_from_raw(
            read_extract(self.spark, self.folder, "raw_transactions")
        )

    @cached_property
    def articles(self) -> DataFrame:
        return build_article_dimension(self.staged_articles)

    @cached_property
    def customers(self) -> DataFrame:
        return build_customer_dimension(self.staged_customers)

    @cached_property
    def fact(self) -> DataFrame:
        return to_fact_rows(self.staged_lines.filter(self.kept.contains("t_dat")))


class StoredModel:
    """Star schema read from a built warehouse. Staged lines include those from feed and streaming ingestion."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse

    @property
    def staged_articles(self) -> DataFrame:
        return self.warehouse.read(STG_ARTICLES)

    @property
    def staged_customers(self) -> DataFrame:
        return self.warehouse.read(STG_CUSTOMERS)

    @property
    def staged_lines(self) -> DataFrame:
        return self.staged_lines_of(None)

    def staged_lines_of(self, months: Sequence[str] | None) -> DataFrame:
        """Read staged lines for the given months, scanning only their files. Pass `None` to read all months."""
        incremental_dfs = (
            self.warehouse.read_or_empty(table, months)
            for table in (STG_FEED, STG_ARRIVALS)
        )
        return union_all(
            df.select(*LINE_COLUMNS)
            for df in (self.warehouse.read(STG_TRANSACTIONS, months), *incremental_dfs)
        )

    @cached_property
    def kept(self) -> RetainedMonthRange:
        return RetainedMonthRange.of(self.staged_lines)

    @property
    def articles(self) -> DataFrame:
        return self.warehouse.read(DIM_ARTICLES)

    @property
    def customers(self) -> DataFrame:
        return self.warehouse.read(DIM_CUSTOMERS)

    @property
    def fact(self) -> DataFrame:
        return self.warehouse.read(FACT_TRANSACTIONS)


Model = ExtractModel | StoredModel


def open_model(spark: SparkSession, folder: str) -> Model:
    """Return the star schema model for a folder containing either a built warehouse or raw extracts."""
    warehouse = Warehouse(spark, folder)
    return (
        StoredModel(warehouse)
        if warehouse.exists(FACT_TRANSACTIONS)
        else ExtractModel(spark, folder)
    )
