"""From raw documents to training tokens: filter, deduplicate, decontaminate, redact and encode.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the corpus table directory, and processes the full output of
the previous stage. All stages except the last preserve the input columns, so extra columns pass through regardless of
their names. Texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from tillhouse.llm import bpe, decontamination, jaccard, pii, quality
from tillhouse.llm.queries import read_table
from tillhouse.scratch import materialize, temporary_tables
from tillhouse.session import start_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on `docs` and drop low-quality, null and blank texts. Does not deduplicate."""
    return quality.drop_low_quality(docs, quality.fit_quality_model(docs))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the lowest `doc_id`. Null and blank texts are not grouped."""
    return jaccard.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain an item from the `benchmark` table. Null and empty texts never match."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`. No rows are dropped, and null texts remain null."""
    return pii.redact_personal_data(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return `doc_id`, token `ids` and `n_tokens`. Null and empty texts produce no tokens."""
    return bpe.encode_documents(docs, bpe.load_vocabulary()).withColumn(
        "n_tokens", size("ids").cast("long")
    )


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with temporary_tables(spark) as materialize_temp:
        for _, stage in cleaning_stages:
            docs = materialize_temp(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new Parquet folder for the token ids")
    args = parser.parse_args()
    run(start_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
