"""Score documents for toxicity with a convolutional classifier and calibrate per-language thresholds."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    floor,
    least,
    lit,
    octet_length,
    row_number,
    sequence,
    struct,
    try_divide,
    xxhash64,
)

from tillhouse.llm.rows import text_or_empty
from tillhouse.llm.tasks import text_bytes, iter_text_chunks, apply_text_udf
from tillhouse.llm.text_cnn import TextCnnConfig, TextCnn, hashed_words
from tillhouse.operators.joins import join_lookup

DEFAULT_THRESHOLD = 0.7
SAMPLE_PER_LABEL = 3000
SAMPLE_TEXT_BYTES = 12_000
MIN_CALIBRATION_ROWS = 10

_THRESHOLD_STEPS = 100


def fit_toxicity_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    sample_per_label: int = SAMPLE_PER_LABEL,
    sample_text_bytes: int = SAMPLE_TEXT_BYTES,
    config: TextCnnConfig = TextCnnConfig(),
) -> TextCnn:
    """Train on a bounded sample of the documents labelled 0 or 1 in `labels_df` (`doc_id`, `toxic`).

    Samples at most `sample_per_label` documents per label by ID hash, then keeps the distinct texts of up to
    `sample_text_bytes`. Longer texts are dropped rather than truncated, since the label may not apply to an excerpt.
    Null labels and IDs are ignored, and an ID with both labels counts as toxic.
    """
    unique_labels_df = _deduplicate_labels(labels_df)
    non_toxic_df, toxic_df = (
        unique_labels_df.filter(col("toxic") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(sample_per_label)
        for label in (0, 1)
    )
    texts_df = docs_df.select("doc_id", text_or_empty().alias("text")).filter(
        octet_length("text") <= sample_text_bytes
    )
    sampled_df = texts_df.join(broadcast(non_toxic_df.union(toxic_df)), "doc_id")
    distinct_df = (
        sampled_df.groupBy("doc_id", "toxic")
        .agg(F.min("text").alias("text"))
        .drop("doc_id")
        .distinct()
    )

    sample = (
        distinct_df.select("toxic", text_bytes())
        .toArrow()
        .sort_by([("text", "ascending"), ("toxic", "ascending")])
    )
    chunks = map(hashed_words, iter_text_chunks(sample["text"]))
    examples = [
        word_hashes
        for hashes, offsets in chunks
        for word_hashes in np.split(hashes, offsets[1:-1])
    ]
    return TextCnn.fit(examples, sample["toxic"].to_numpy(), config)


def score_toxicity(docs_df: DataFrame, model: TextCnn) -> DataFrame:
    """Return `doc_id`, `lang` and a toxicity `score` from 0 to 1, computed solely from each document's full text.

    Null text is scored as empty, and identical texts get the same score. The model's size is fixed by its architecture.
    """
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(model)
    score = apply_text_udf(
        docs_df.sparkSession,
        lambda texts: pa.array(broadcast_model.value.scores(texts)),
        "double",
    )
    return docs_df.select("doc_id", "lang", score.alias("score"))


def calibrate_thresholds(
    scores_df: DataFrame, labels_df: DataFrame, min_rows: int = MIN_CALIBRATION_ROWS
) -> DataFrame:
    """Return the `threshold` for each `lang`, in steps of 0.01, that maximises F1 over all its labelled scores.

    Ties go to the threshold closest to the default. Null is treated as its own language. Languages with fewer than
    `min_rows` examples of either label are omitted.
    """
    score_bin = least(
        floor(col("score") * _THRESHOLD_STEPS), lit(_THRESHOLD_STEPS - 1)
    ).alias("step")
    histogram_df = (
        scores_df.join(_deduplicate_labels(labels_df), "doc_id")
        .groupBy("lang", "toxic", score_bin)
        .count()
    )
    is_flagged = (col("step") >= col("cut")).cast("int")
    true_positives = F.sum(col("count") * col("toxic") * is_flagged)
    toxic_count = F.sum(col("count") * col("toxic"))
    metrics_df = (
        histogram_df.withColumn(
            "cut", explode(sequence(lit(1), lit(_THRESHOLD_STEPS - 1)))
        )
        .groupBy("lang", (col("cut") / _THRESHOLD_STEPS).alias("threshold"))
        .agg(
            try_divide(
                2 * true_positives, toxic_count + F.sum(col("count") * is_flagged)
            ).alias("f1"),
            least(toxic_count, F.sum("count") - toxic_count).alias("rarer_label"),
        )
        .filter(col("rarer_label") >= min_rows)
    )
    distance_from_default = F.abs(col("threshold") - DEFAULT_THRESHOLD)
    rank_window = Window.partitionBy("lang").orderBy(
        desc("f1"), distance_from_default, "threshold"
    )
    return (
        metrics_df.withColumn("place", row_number().over(rank_window))
        .filter("place = 1")
        .select("lang", "threshold")
    )


def flag_by_language(scores_df: DataFrame, thresholds_df: DataFrame) -> DataFrame:
    """Return scores with their language's `threshold` (or the default), marking those at or above it as `flagged`."""
    join_key = struct("lang").alias("language")
    lookup_df = thresholds_df.select(join_key, "threshold")
    joined_df = join_lookup(
        scores_df.select("doc_id", "lang", "score", join_key), lookup_df, "language"
    ).drop("language")
    threshold = coalesce("threshold", lit(DEFAULT_THRESHOLD))
    return joined_df.withColumns(
        {"threshold": threshold, "flagged": col("score") >= threshold}
    )


def _deduplicate_labels(labels_df: DataFrame) -> DataFrame:
    valid_df = labels_df.select("doc_id", col("toxic").cast("int")).filter(
        "doc_id IS NOT NULL AND toxic IN (0, 1)"
    )
    return valid_df.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
