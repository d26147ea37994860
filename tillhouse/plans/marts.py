"""Build the three monthly marts. Distinct counts are exact; line counts and amounts reconcile with the fact table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    posexplode,
    sort_array,
    struct,
)

from tillhouse.functions import average_amount, total_amount
from tillhouse.functions.ids import pack_id, unpack_id
from tillhouse.operators.keys import SkewedKeys, KeyEncoding
from tillhouse.operators.rows import union_all
from tillhouse.plans.model import Model, open_model
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import (
    AGG_ARTICLE_MONTHLY,
    AGG_CUSTOMER_MONTHLY,
    AGG_SALES_MONTHLY,
    ARTICLE_ATTRIBUTES,
    CUSTOMER_ATTRIBUTES,
    Table,
)


def sales_aggregates() -> list[Column]:
    """Return expressions that aggregate fact rows into `transaction_count` and `total_sales_amount`."""
    return [
        count("*").alias("transaction_count"),
        total_amount().alias("total_sales_amount"),
    ]


def sales_rollup_aggregates() -> list[Column]:
    """Return expressions that roll up pre-aggregated `transaction_count` and `total_sales_amount` values."""
    return [
        F.sum("transaction_count").alias("transaction_count"),
        total_amount("total_sales_amount").alias("total_sales_amount"),
    ]


def customer_count() -> Column:
    return count_distinct("customer_id").alias("customer_count")


def article_count() -> Column:
    return count_distinct("article_id").alias("article_count")


def _with_average(totals_df: DataFrame) -> DataFrame:
    return totals_df.withColumn(
        "avg_price_amount",
        average_amount("total_sales_amount", col("transaction_count")),
    )


def with_attributes(
    df: DataFrame, dimension_df: DataFrame, join_key: str, attributes: list[str]
) -> DataFrame:
    """Left join dimension attributes onto `df`, replacing any existing ones. Assumes few rows per join key."""
    attributes_df = dimension_df.select(pack_id(join_key), *attributes)
    joined_df = (
        df.drop(*attributes)
        .withColumn(join_key, pack_id(join_key))
        .join(attributes_df, join_key, "left")
    )
    return joined_df.withColumn(join_key, unpack_id(join_key))


def _aggregate_monthly_sales(
    fact: DataFrame, key: str, distinct_count: Column, dimension_df: DataFrame
) -> DataFrame:
    """Aggregate sales by month and key, then join the dimension attributes onto the aggregated rows.

    A single repartition by key serves the distinct count, the totals and the join. Skewed keys, such as best sellers
    or shared accounts, use partial aggregation instead, so that no single task receives all of their rows.
    """
    skewed_keys = SkewedKeys.of(fact, key)
    splits = (skewed_keys.outside(fact).repartition(key), dimension_df), (
        skewed_keys.within(fact),
        skewed_keys.within(dimension_df),
    )
    return union_all(
        lines_df.groupBy("transaction_ym", key)
        .agg(*sales_aggregates(), distinct_count)
        .join(attributes_df, key, "left")
        for lines_df, attributes_df in splits
    )


def sales_mart(fact: DataFrame, encoding: KeyEncoding | None = None) -> DataFrame:
    """Aggregate sales by month and channel. Null channels form their own group."""
    grouped = (encoding.encode(fact) if encoding else fact).groupBy(
        "transaction_ym", "sales_channel_id"
    )
    totals_df = grouped.agg(*sales_aggregates(), customer_count(), article_count())
    return _with_average(totals_df).select(*AGG_SALES_MONTHLY.columns)


def article_mart(
    fact: DataFrame, articles: DataFrame, encoding: KeyEncoding | None = None
) -> DataFrame:
    """Aggregate sales by month and article, and add the article attributes."""
    encoded_df = (encoding or KeyEncoding.of(fact, "customer_id")).encode(fact)
    attributes_df = articles.select("article_id", *ARTICLE_ATTRIBUTES)
    return _aggregate_monthly_sales(
        encoded_df, "article_id", customer_count(), attributes_df
    ).select(*AGG_ARTICLE_MONTHLY.columns)


def customer_mart(
    fact: DataFrame, customers: DataFrame, encoding: KeyEncoding | None = None
) -> DataFrame:
    """Aggregate sales by month and customer, and add the customer attributes."""
    encoding = encoding or KeyEncoding.of(fact, "customer_id")
    encoded_df = encoding.encode(fact).withColumnRenamed("customer_id", "code")
    attributes_df = with_attributes(
        encoding.names, customers, "customer_id", CUSTOMER_ATTRIBUTES
    )
    totals_df = _aggregate_monthly_sales(
        encoded_df, "code", article_count(), attributes_df
    )
    return _with_average(totals_df).select(*AGG_CUSTOMER_MONTHLY.columns)


def mart_rows(
    mart: Table, fact: DataFrame, model: Model, encoding: KeyEncoding | None = None
) -> DataFrame:
    """Build a mart's rows for writing from the given fact rows and the model's dimensions.

    Marts that are built together can share the same customer ID `encoding`.
    """
    builders = {
        AGG_SALES_MONTHLY: lambda: sales_mart(fact, encoding).hint(
            "rebalance", mart.partition
        ),
        AGG_ARTICLE_MONTHLY: lambda: article_mart(fact, model.articles, encoding),
        AGG_CUSTOMER_MONTHLY: lambda: customer_mart(fact, model.customers, encoding),
    }
    return builders[mart]()


def get_earliest_rows(sales_df: DataFrame, limit: int = 10) -> DataFrame:
    """Return the first `limit` sales mart rows ordered by month and channel (nulls first), numbered in `row_no`."""
    earliest_df = sales_df.orderBy("transaction_ym", "sales_channel_id").limit(limit)
    sorted_rows = sort_array(collect_list(struct(*AGG_SALES_MONTHLY.columns)))
    numbered_df = earliest_df.agg(sorted_rows.alias("rows")).select(
        posexplode("rows").alias("place", "row")
    )
    return numbered_df.selectExpr("place + 1 AS row_no", "row.*")


def _build_and_read_mart(spark: SparkSession, folder: str, mart: Table) -> DataFrame:
    model = open_model(spark, folder)
    warehouse = Warehouse.temporary(spark)
    warehouse.replace(mart, mart_rows(mart, model.fact, model))
    return warehouse.read(mart)


def agg_sales_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Build the sales mart: line count, distinct customers and articles, total and average amount by month and channel."""
    return _build_and_read_mart(spark, folder, AGG_SALES_MONTHLY)


def agg_article_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Build the article mart: line count, distinct customers and amount by month and article, with article attributes."""
    return _build_and_read_mart(spark, folder, AGG_ARTICLE_MONTHLY)


def agg_customer_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Build the customer mart: line count, distinct articles and amounts by month and customer, with age and membership."""
    return _build_and_read_mart(spark, folder, AGG_CUSTOMER_MONTHLY)


def top_n_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten earliest rows of the sales mart as a sanity check on a build."""
    return get_earliest_rows(sales_mart(open_model(spark, folder).fact))
