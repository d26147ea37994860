"""Test the physical plan properties that job performance depends on at scale."""

from __future__ import annotations

import re

import duckdb
import pytest
from pyspark.sql.functions import col, explode, lit, sequence, sha2

from tests.support import get_parquet_mtimes
from tillhouse import scratch
from tillhouse.analytics import articles, customers, sales
from tillhouse.plans import marts
from tillhouse.plans.build import create_temp_warehouse
from tillhouse.plans.layout import FACT_WRITE_OPTIONS, find_purchases, apply_fact_layout
from tillhouse.plans.model import StoredModel, open_model
from tillhouse.tables import FACT_TRANSACTIONS, STAR_SCHEMA_TABLES, STG_TRANSACTIONS


@pytest.fixture(scope="module")
def stored(spark, folders):
    return StoredModel(
        create_temp_warehouse(
            spark, folders["awkward"], (STG_TRANSACTIONS, *STAR_SCHEMA_TABLES)
        )
    )


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_each_price_is_parsed_once(spark, folders, plan_of):
    assert (
        plan_of(
            open_model(spark, folders["awkward"]).fact.filter("price_amount > 0")
        ).count("RLIKE(price")
        == 1
    )


def test_mart_prunes_columns_and_joins_after_aggregation(stored, plan_of):
    plan = plan_of(marts.article_mart(stored.fact, stored.articles))
    assert (
        "ReadSchema: struct<customer_id:string,article_id:string,price_amount:decimal(18,2)>"
        in plan
    )
    assert "detail_desc" not in plan
    assert plan.index("Join") < plan.index("HashAggregate")


def test_lookups_use_partition_pruning_and_predicate_pushdown(stored, plan_of):
    date_lookup_plan = plan_of(
        find_purchases(stored.fact, "transaction_date", "2023-04-03")
    )
    assert re.search(
        r"PartitionFilters: .*transaction_ym#\d+ = 2023-04", date_lookup_plan
    )
    for column, value in {
        "customer_id": "till",
        "article_id": "0000000002",
        "sales_channel_id": "1",
    }.items():
        assert f"EqualTo({column},{value})" in plan_of(
            find_purchases(stored.fact, column, value)
        )


def test_month_with_many_customers_gets_a_bloom_filter(stored, warehouse):
    exploded_df = stored.fact.limit(1).withColumn(
        "n", explode(sequence(lit(1), lit(30_000)))
    )
    fact_df = exploded_df.withColumn("customer_id", sha2(col("n").cast("string"), 256))
    warehouse.replace(FACT_TRANSACTIONS, apply_fact_layout(fact_df), FACT_WRITE_OPTIONS)
    (path,) = get_parquet_mtimes(warehouse.root)
    probe = duckdb.execute(
        "SELECT bloom_filter_excludes FROM parquet_bloom_probe(?, 'customer_id', '7')",
        [path],
    )
    assert probe.fetchall() == [(True,)]


def test_reports_avoid_python_udfs_cartesian_joins_and_single_partition_windows(
    stored, plan_of
):
    reports = [
        marts.sales_mart(stored.fact),
        articles.abc_classes(stored.fact, stored.articles),
        articles.best_sellers(stored.fact, stored.articles),
        customers.channel_transitions(stored.fact, stored.kept),
        sales.daily_trend(stored.fact, stored.kept),
        sales.hierarchy_rollup(stored.fact, stored.articles),
    ]
    for report_df in reports:
        assert not re.search(
            "Python|Cartesian|NestedLoop|SinglePartition", plan_of(report_df)
        )


def test_intermediate_results_are_written_to_the_checkpoint_dir(spark):
    (path,) = scratch.materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path
