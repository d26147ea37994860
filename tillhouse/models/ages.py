"""Impute customer ages from the sections they buy in, replacing the dimension's placeholder value of zero."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    exp,
    expr,
    floor,
    get,
    isnotnull,
    lit,
    size,
    substring,
    transform,
    when,
)

from tillhouse.analytics.sales import VALID_AGE_RANGE
from tillhouse.operators.joins import enrich_articles, join_lookup
from tillhouse.plans.model import open_model
from tillhouse.scratch import checkpoint, materialize

# Customers whose ID ends in one of these are excluded from training and used to evaluate the predictions.
HOLDOUT_ID_SUFFIXES = ("0", "1", "2")
_BAND_YEARS = 4
# Purchases are highly correlated, so each customer's history is capped at this many effective observations.
_MAX_EVIDENCE_WEIGHT = 4
# Smooth each section with this many pseudo-observations that follow the known age distribution.
_PRIOR_WEIGHT = 10
_DEFAULT_AGE = 40.0


def estimate_ages(
    fact: DataFrame, articles: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return `known_age`, `held_out`, `predicted_age` and `filled_age` for every customer in the dimension.

    Naive Bayes computes a posterior over age bands from the sections a customer buys in. Ages are bimodal, so the
    estimate is the posterior median; the mean would fall between the modes. Customers with no purchases get the
    overall median.
    """
    customer_articles = fact.select("customer_id", "article_id").distinct()
    purchases = enrich_articles(
        customer_articles, articles, ["section_name"], probe=fact
    )
    section_counts = materialize(
        purchases.groupBy("customer_id", "section_name").agg(
            F.count("*").alias("articles")
        )
    )
    age = col("age")
    known_age = when(age.between(*VALID_AGE_RANGE), age)
    id_suffix = substring("customer_id", -1, 1)
    is_holdout = (
        isnotnull(known_age)
        & isnotnull("all_articles")
        & id_suffix.isin(*HOLDOUT_ID_SUFFIXES)
    )
    customer_totals = section_counts.groupBy("customer_id").agg(
        F.sum("articles").alias("all_articles")
    )
    profiles = checkpoint(
        customers.join(customer_totals, "customer_id", "left").select(
            "customer_id",
            known_age.alias("known_age"),
            is_holdout.alias("held_out"),
            when(~is_holdout, floor(known_age / _BAND_YEARS)).alias("band"),
            (
                _MAX_EVIDENCE_WEIGHT / (col("all_articles") + _MAX_EVIDENCE_WEIGHT - 1)
            ).alias("evidence_per_article"),
        )
    )
    bands = sorted(
        profiles.dropna(subset=["band"])
        .groupBy("band")
        .agg(F.count("*"), avg("known_age"))
        .collect()
    )
    if bands:
        training_count = sum(count for _, count, _ in bands)
        priors = {band: count / training_count for band, count, _ in bands}
        predictions = _with_predicted_age(
            _with_log_odds(profiles, section_counts, priors),
            [mean_age for _, _, mean_age in bands],
        )
    else:
        predictions = profiles.withColumn("predicted_age", lit(_DEFAULT_AGE))
    filled_age = coalesce("known_age", F.round("predicted_age").cast("int")).alias(
        "filled_age"
    )
    return predictions.select(
        "customer_id", "known_age", "held_out", "predicted_age", filled_age
    )


def _with_log_odds(
    profiles: DataFrame, section_counts: DataFrame, priors: dict[int, float]
) -> DataFrame:
    """Add a `log_odds` array: each band's log prior plus the weighted log lift of the customer's sections."""
    weight = col("articles") * col("evidence_per_article")
    evidence = join_lookup(section_counts, profiles, "customer_id", "inner").withColumn(
        "weight", weight
    )
    lifts = (
        evidence.dropna(subset=["band"])
        .groupBy("section_name")
        .agg(
            *(
                expr(
                    f"ln((sum(IF(band = {band}, weight, 0)) / {prior}D + {_PRIOR_WEIGHT})"
                    f" / (sum(weight) + {_PRIOR_WEIGHT})) AS lift_{band}"
                )
                for band, prior in priors.items()
            )
        )
    )
    log_odds = array(
        *(
            expr(f"{math.log(prior)}D + sum(weight * lift_{band})")
            for band, prior in priors.items()
        )
    )
    posteriors = (
        join_lookup(evidence, lifts, "section_name", "inner")
        .groupBy("customer_id")
        .agg(log_odds.alias("log_odds"))
    )
    log_priors = lit([math.log(prior) for prior in priors.values()])
    return profiles.join(posteriors, "customer_id", "left").withColumn(
        "log_odds", coalesce("log_odds", log_priors)
    )


def _with_predicted_age(profiles: DataFrame, band_mean_ages: list[float]) -> DataFrame:
    """Add `predicted_age`: the mean known age of the band that contains the posterior median."""

    def array_sum(values: Column) -> Column:
        return aggregate(values, lit(0.0), lambda acc, x: acc + x)

    odds = col("odds")
    below_median = F.filter(
        odds, lambda _, i: array_sum(F.slice(odds, 1, i + 1)) * 2 < col("all_odds")
    )
    return (
        profiles.withColumn("odds", transform("log_odds", lambda x: exp(x)))
        .withColumn("all_odds", array_sum(odds))
        .withColumn("predicted_age", get(lit(band_mean_ages), size(below_median)))
    )


def impute_customer_age(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing customer ages from purchase history, with a holdout set for measuring error."""
    model = open_model(spark, folder)
    return estimate_ages(model.fact, model.articles, model.customers)
