"""Predict repurchase probability to identify customers at risk of churn."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    datediff,
    exp,
    explode,
    lit,
    log1p,
    sequence,
    when,
)

from tillhouse.operators.months import RetainedMonthRange
from tillhouse.plans.model import open_model
from tillhouse.scratch import checkpoint

# Train on this many full periods before the cutoff, so that the data covers more than one season.
_TRAINING_PERIODS = 2
# Time constants, in days, for the exponentially decayed visit counts.
_LOOKBACK_DAYS = (45, 180)
_MIN_TENURE_DAYS = 30


def build_customer_snapshots(
    fact: DataFrame,
    customers: DataFrame,
    month_range: RetainedMonthRange,
    period_days: int,
) -> DataFrame:
    """Build customer features as of 1, 2, ... `periods_back` from the end date, labelled by next-period repurchase."""
    days_ago = col("days_ago")
    days_before_cutoff = when(days_ago >= 0, days_ago)
    snapshots = (
        fact.select("customer_id", "transaction_date")
        .distinct()
        .withColumn(
            "periods_back", explode(sequence(lit(1), lit(1 + _TRAINING_PERIODS)))
        )
        .withColumn(
            "days_ago",
            datediff(month_range.end, "transaction_date")
            - col("periods_back") * period_days,
        )
        .groupBy("customer_id", "periods_back")
        .agg(
            F.min(days_before_cutoff).alias("recency_days"),
            count(days_before_cutoff).alias("basket_count"),
            F.max(days_before_cutoff).alias("tenure"),
            bool_or(days_ago.between(-period_days, -1)).alias("bought_again"),
            *(
                F.sum(exp(-days_before_cutoff / days)).alias(f"visits_{days}")
                for days in _LOOKBACK_DAYS
            ),
        )
        .filter("basket_count > 0")
        .join(customers.select("customer_id", "fn", "active"), "customer_id", "left")
    )
    recency_ratio = (
        col("recency_days") * col("basket_count") / (col("tenure") + _MIN_TENURE_DAYS)
    )
    numeric_features = [
        "recency_days",
        "basket_count",
        "tenure",
        recency_ratio,
        *(f"visits_{days}" for days in _LOOKBACK_DAYS),
    ]
    contact_flags = [
        col(flag).eqNullSafe("1").cast("double") for flag in ("fn", "active")
    ]
    features = array_to_vector(
        array(*map(log1p, numeric_features), *contact_flags)
    ).alias("features")
    return snapshots.select(
        "customer_id",
        "recency_days",
        "basket_count",
        "bought_again",
        "periods_back",
        features,
    )


def predict_repurchase_probabilities(
    fact: DataFrame,
    customers: DataFrame,
    month_range: RetainedMonthRange,
    period_days: int = 90,
) -> DataFrame:
    """Predict the repurchase `probability` of customers who had bought by the cutoff, `period_days` before the end.

    The logistic regression is trained on earlier snapshots whose labels were all known by the cutoff, so it can be
    evaluated against `bought_again` without data leakage.
    """
    snapshots = checkpoint(
        build_customer_snapshots(fact, customers, month_range, period_days)
    )
    current = snapshots.filter("periods_back = 1")
    training = snapshots.filter("periods_back > 1").selectExpr(
        "features", "double(bought_again) AS label"
    )
    if training.isEmpty():
        scored = current.withColumn("probability", lit(0.5))
    else:
        estimator = LogisticRegression(
            family="binomial",
            regParam=1e-3,
            maxIter=25,
            tol=1e-4,
            probabilityCol="chances",
        )
        scored = (
            estimator.fit(training)
            .transform(current)
            .withColumn("probability", vector_to_array("chances")[1])
        )
    return scored.select(
        "customer_id", "recency_days", "basket_count", "bought_again", "probability"
    )


def predict_repurchase(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each customer's probability of repurchasing within 90 days, alongside the actual outcome."""
    model = open_model(spark, folder)
    return predict_repurchase_probabilities(model.fact, model.customers, model.kept)
