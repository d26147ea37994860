"""Test tie handling and thresholds in the reports against hand-calculated results."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from tests.support import make_df, collect_sorted_rows
from tillhouse.analytics.articles import abc_classes
from tillhouse.analytics.customers import rfm_scores
from tillhouse.analytics.sales import sales_by_status
from tillhouse.operators.months import RetainedMonthRange
from tillhouse.plans.amendments import build_customer_versions
from tillhouse.quality.purchases import find_price_outliers
from tillhouse.sources.extracts import SCHEMAS
from tillhouse.tables import DIM_CUSTOMERS, FACT_TRANSACTIONS


def make_sale(amount, article="a", customer="c", day=1):
    date_fields = {"transaction_date": date(2023, 2, day), "transaction_ym": "2023-02"}
    return {
        **date_fields,
        "article_id": article,
        "customer_id": customer,
        "price_amount": Decimal(amount),
    }


def make_fact_df(spark, sales):
    return make_df(spark, FACT_TRANSACTIONS.schema, sales)


def make_customer_and_status_updates(spark, *changes):
    """Return a dimension where customer "c" has status NEW, and that customer's status updates in arrival order."""
    records = [
        {
            "src_ord": src_ord,
            "changed_at": changed_at,
            "customer_id": "c",
            "club_member_status": status,
        }
        for src_ord, (changed_at, status) in enumerate(changes)
    ]
    customers_df = make_df(
        spark, DIM_CUSTOMERS.schema, [{"customer_id": "c", "club_member_status": "NEW"}]
    )
    return customers_df, make_df(spark, SCHEMAS["customer_updates"], records)


def test_article_starting_exactly_at_an_abc_threshold_is_in_the_next_class(spark):
    amounts = {"a": 65, "c": 15, "b": 15, "d": 5, "refund": -7}
    fact_df = make_fact_df(
        spark, [make_sale(amount, article) for article, amount in amounts.items()]
    )
    classes_df = abc_classes(
        fact_df, make_df(spark, "article_id string", [("a",), ("unsold",)])
    )
    assert collect_sorted_rows(classes_df) == [
        ("a", 65, 1, 0.65, "A"),
        ("b", 15, 2, 0.8, "A"),
        ("c", 15, 3, 0.95, "B"),
        ("d", 5, 4, 1.0, "C"),
        ("refund", -7, None, None, "N"),
        ("unsold", 0, None, None, "N"),
    ]


def test_tied_customers_share_the_rfm_score_of_their_minimum_rank(spark):
    purchases = {
        "a": [(1, 10)],
        "b": [(1, 10)],
        "c": [(1, 10)],
        "d": [(2, 5), (20, 5)],
        "e": [(28, 30), (28, -40)],
    }
    fact_df = make_fact_df(
        spark,
        [
            make_sale(amount, customer=customer, day=day)
            for customer in purchases
            for day, amount in purchases[customer]
        ],
    )
    retained_months = RetainedMonthRange.of(
        make_df(spark, "t_dat date", [(date(2023, 1, 1),), (date(2023, 3, 1),)])
    )
    assert collect_sorted_rows(rfm_scores(fact_df, retained_months)) == [
        ("a", 27, 1, 10, 1, 1, 2),
        ("b", 27, 1, 10, 1, 1, 2),
        ("c", 27, 1, 10, 1, 1, 2),
        ("d", 8, 2, 10, 4, 5, 2),
        ("e", 0, 1, -10, 5, 1, 1),
    ]


def test_price_exactly_five_times_the_lower_median_is_not_an_outlier(spark):
    amounts = {
        "a": ["1.99", "2", "10", "20", "50", "50.01", "0"],
        "too few": ["1", "1", "1", "900", "-1"],
    }
    outliers_df = find_price_outliers(
        make_fact_df(
            spark,
            [
                make_sale(amount, article)
                for article in amounts
                for amount in amounts[article]
            ],
        )
    )
    assert collect_sorted_rows(
        outliers_df, "article_id", "price_amount", "median_amount", "problem"
    ) == [
        ("a", 0, 10, "not_positive"),
        ("a", Decimal("1.99"), 10, "low"),
        ("a", Decimal("50.01"), 10, "high"),
        ("too few", -1, None, "not_positive"),
    ]


def test_scd2_history_is_chronological_and_skips_superseded_unchanged_and_undated_updates(
    spark,
):
    may, june, july = (datetime(2023, month, 1) for month in (5, 6, 7))
    changes = [
        (july, "NEW"),
        (may, "OVERRULED"),
        (may, "ACTIVE"),
        (june, "ACTIVE"),
        (None, "UNTIMED"),
    ]
    versions_df = build_customer_versions(
        *make_customer_and_status_updates(spark, *changes)
    )
    assert collect_sorted_rows(
        versions_df,
        "version_no",
        "club_member_status",
        "valid_from",
        "valid_to",
        "is_current",
    ) == [
        (1, "NEW", None, may, False),
        (2, "ACTIVE", may, july, False),
        (3, "NEW", july, None, True),
    ]


def test_sales_use_the_status_as_of_the_start_of_the_day(spark):
    changes = [
        (datetime(2023, 2, 2), "OVERRULED"),
        (datetime(2023, 2, 2), "ACTIVE"),
        (None, "UNTIMED"),
    ]
    changes.append((datetime(2023, 2, 3, 0, 0, 1), None))
    fact_df = make_fact_df(
        spark,
        [make_sale(10**day, day=day) for day in (1, 2, 3, 4)]
        + [make_sale(1, customer="unknown")],
    )
    totals_df = sales_by_status(
        fact_df, *make_customer_and_status_updates(spark, *changes)
    )
    assert collect_sorted_rows(
        totals_df,
        "club_member_status",
        "transaction_count",
        "customer_count",
        "total_sales_amount",
    ) == [
        (None, 2, 2, 10_001),
        ("ACTIVE", 2, 1, 1100),
        ("NEW", 1, 1, 10),
    ]
