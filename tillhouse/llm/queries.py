"""Queries that run each corpus operator, with production settings, over a full table in a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    octet_length,
    sha2,
    size,
    transform,
    xxhash64,
)

from tillhouse.llm import (
    bpe,
    decontamination,
    embedding_dedup,
    jaccard,
    line_dedup,
    pii,
    quality,
    sharding,
    suffix_dedup,
    toxicity,
)
from tillhouse.llm.rows import text_or_empty
from tillhouse.scratch import materialize

SHARDS = 24
RECORD_HEADER_BYTES = 8


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's span count per base kind, a digest of its base spans, and all its PII spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(span_strings, ",")

    return pii.find_personal_data(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(_count(filter_spans(kind)).alias(f"n_{kind}") for kind in pii.BASE_FORMATS),
        sha2(format_spans(filter_spans(*pii.BASE_FORMATS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        _count(filter_spans(pii.SECRET, pii.DISCOVERED)).alias("n_added"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for toxicity and apply both the default and the calibrated per-language threshold.

    A third of the ids are held out: their labels are excluded from training and threshold calibration.
    """
    held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").filter(~held_out)
    scores = materialize(
        toxicity.score_toxicity(docs, toxicity.fit_toxicity_model(docs, labels))
    )
    return toxicity.flag_by_language(
        scores, toxicity.calibrate_thresholds(scores, labels)
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        col("threshold").alias("language_threshold"),
        col("flagged").alias("flagged_in_language"),
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate lines and passages of long lines, returning each document's remaining text and removed spans."""
    removed_chars = expr(
        "aggregate(removed, 0L, (total, span) -> total + span.end - span.start)"
    )
    return line_dedup.remove_repeated_units(
        read_table(spark, folder, "documents")
    ).select(
        "doc_id",
        removed_chars.alias("n_removed"),
        _count("removed").alias("n_spans"),
        "removed",
        "text",
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's near-duplicate edges and connected component within its label, and whether it is kept."""
    groups = embedding_dedup.find_near_duplicate_vectors(
        read_table(spark, folder, "embeddings")
    )
    return groups.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes in 200-byte substrings duplicated in the corpus, and hash the remaining bytes."""
    return suffix_dedup.remove_repeated_strings(
        read_table(spark, folder, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        _count("spans").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents containing exact or edited benchmark items, with each match's item, position and similarity."""
    docs = read_table(spark, folder, "documents")
    benchmark = read_table(spark, folder, "benchmark")
    return decontamination.find_benchmark_items(docs, benchmark).select(
        "doc_id",
        (size("matches") > 0).alias("contaminated"),
        _count("matches").alias("n_matches"),
        "matches",
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to 24 shards balanced by byte size, keeping identical texts adjacent.

    `grown_shard` is null because a size-based layout must be recomputed when the shard count changes.
    """
    text = text_or_empty()
    records = read_table(spark, folder, "documents").select(
        "doc_id",
        (octet_length(text).cast("long") + RECORD_HEADER_BYTES).alias("size"),
        crc32(text).alias("text_crc32"),
        xxhash64(text).alias("text_hash"),
    )
    assignments = sharding.assign_shards(
        records, SHARDS, col("size"), key=col("text_hash"), identity=col("doc_id")
    )
    return assignments.selectExpr(
        "record.doc_id",
        "size",
        "record.text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's BPE token count, with digests of its token ids and decoded text."""
    return bpe.encode_documents(
        read_table(spark, folder, "documents"), bpe.load_vocabulary(), decode=True
    ).select(
        "doc_id",
        _count("ids").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's five-word shingle count and its connected component at Jaccard similarity >= 0.75."""
    return jaccard.find_near_duplicate_groups(
        read_table(spark, folder, "documents")
    ).drop("text_hash")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being good quality, learned by weak supervision, and whether it is kept."""
    docs = read_table(spark, folder, "documents")
    scores = quality.score_quality(docs, quality.fit_quality_model(docs))
    return scores.withColumn("kept", col("score") >= quality.MIN_SCORE)


def _count(array_col: Column | str) -> Column:
    return size(array_col).cast("long")
