"""Log of the amendments merged into a dimension since its last full extract, so they can be reapplied on rebuild."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, struct

from tillhouse.functions.ids import pack_id
from tillhouse.operators.joins import build_bloom_filter
from tillhouse.operators.rows import dedup_by_key
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import (
    AGG_ARTICLE_MONTHLY,
    AGG_CUSTOMER_MONTHLY,
    DIM_CUSTOMERS_UPDATED,
    ARTICLE_ATTRIBUTES,
    CUSTOMER_ATTRIBUTES,
    DIM_ARTICLES,
    STG_ARTICLES,
    STG_CUSTOMERS,
    Field,
    Table,
)


@dataclass(frozen=True)
class AmendmentLog:
    """Change log of full `dimension` rows, one partition per merge. `attributes` are denormalized into `mart`."""

    dimension: Table
    mart: Table
    attributes: list[str]

    @property
    def table(self) -> Table:
        fields = (*self.dimension.fields, Field("merge_no", "int"))
        return Table(f"{self.dimension.name}_amendments", fields, partition="merge_no")

    def record(self, warehouse: Warehouse, df: DataFrame) -> None:
        warehouse.replace_partition(
            self.table,
            max(map(int, warehouse.partitions(self.table)), default=0) + 1,
            df,
        )

    def ends_with(self, warehouse: Warehouse, df: DataFrame) -> bool:
        """Return whether every row in `df` is already the latest log entry for its key."""
        key = self.dimension.key
        columns = self.dimension.columns
        entries = warehouse.read_or_empty(self.table).join(df, key, "left_semi")
        latest_df = dedup_by_key(entries, key, [desc("merge_no")])
        return df.select(*columns).subtract(latest_df.select(*columns)).isEmpty()

    def reapplied(self, warehouse: Warehouse, df: DataFrame) -> DataFrame:
        """Upsert the latest amendment for each key into dimension rows built from staging."""
        amendments = warehouse.read_or_empty(self.table)
        latest_df = dedup_by_key(
            amendments, self.dimension.key, [desc("merge_no")]
        ).drop("merge_no")
        return df.join(amendments, self.dimension.key, "left_anti").unionByName(
            latest_df, allowMissingColumns=True
        )

    def outdated_months(self, warehouse: Warehouse) -> set[str]:
        """Return the months in which an amended key's attributes differ between the mart and the dimension."""
        if not warehouse.partitions(self.table):
            return set()
        key = self.dimension.key
        attributes = struct(*self.attributes)
        amended_df = warehouse.read_keys(self.dimension, warehouse.read(self.table))
        current_df = amended_df.select(pack_id(key), attributes.alias("current"))
        mart_df = build_bloom_filter(warehouse.read(self.table), key)(
            warehouse.read_or_empty(self.mart)
        )
        stale_df = (
            mart_df.withColumn(key, pack_id(key))
            .join(current_df, key)
            .filter(attributes != col("current"))
        )
        return {
            row[0] for row in stale_df.select(self.mart.partition).distinct().collect()
        }


CUSTOMER_AMENDMENTS = AmendmentLog(
    DIM_CUSTOMERS_UPDATED, AGG_CUSTOMER_MONTHLY, CUSTOMER_ATTRIBUTES
)
ARTICLE_AMENDMENTS = AmendmentLog(DIM_ARTICLES, AGG_ARTICLE_MONTHLY, ARTICLE_ATTRIBUTES)
AMENDMENT_LOG_BY_TABLE = {
    STG_ARTICLES: ARTICLE_AMENDMENTS,
    STG_CUSTOMERS: CUSTOMER_AMENDMENTS,
}


def find_months_with_stale_attributes(warehouse: Warehouse, mart: Table) -> set[str]:
    """Return the mart's months whose attributes are stale after amendments, although their metrics are correct."""
    return {
        month
        for log in AMENDMENT_LOG_BY_TABLE.values()
        if log.mart == mart
        for month in log.outdated_months(warehouse)
    }
