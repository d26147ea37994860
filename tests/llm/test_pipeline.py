"""End-to-end tests of the pipeline and per-table queries on Parquet input. All PII here is synthetic."""

from __future__ import annotations

import hashlib
import zlib

import pytest
from pyspark.sql.functions import col, length, size

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, prose
from tests.support import make_df, collect_sorted_rows
from tillhouse.llm import queries
from tillhouse.llm.bpe import decode_documents, load_vocabulary
from tillhouse.session import run_concurrently

BENCHMARK_ITEM = prose(9000, 3)


def write_corpus(corpus_dir, docs) -> str:
    docs.write.parquet(str(corpus_dir / "documents.parquet"))
    make_df(
        docs.sparkSession, "item_id long, text string", [(1, BENCHMARK_ITEM)]
    ).write.parquet(str(corpus_dir / "benchmark.parquet"))
    return str(corpus_dir)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_pipeline_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    clean_texts = [prose(seed) for seed in range(150)] + [prose(150, 4000)]
    pii_text = prose(200) + " Write to someone@example.org today."
    low_quality_texts = [
        " ".join(word.upper() + "!!" for word in prose(seed, 1).split() * 9)
        for seed in range(300, 320)
    ]
    rejected_texts = [
        clean_texts[0],
        clean_texts[1] + " And one more.",
        f"{prose(201)}\n{BENCHMARK_ITEM}",
        None,
        "",
        *low_quality_texts,
    ]
    docs = make_documents_df(spark, [*clean_texts, pii_text, *rejected_texts])
    encoded_df = corpus_pipeline.run(
        spark, write_corpus(tmp_path, docs.union(docs.filter("doc_id = 2")))
    )

    assert encoded_df.filter(size("ids") != col("n_tokens")).isEmpty()
    expected = [*clean_texts, pii_text.replace("someone@example.org", "[EMAIL]")]
    assert collect_sorted_rows(decode_documents(encoded_df, load_vocabulary())) == list(
        enumerate(expected)
    )


@pytest.mark.parametrize("texts", [EDGE_CASE_TEXTS * 2, []], ids=["odd", "empty"])
def test_each_stage_handles_edge_cases_in_isolation(spark, tmp_path, texts):
    corpus_dir = write_corpus(
        tmp_path,
        make_documents_df(
            spark, texts, ids=[None, *range(1, len(EDGE_CASE_TEXTS))] * 2
        ),
    )
    docs = queries.read_table(spark, corpus_dir, "documents")
    *cleaned_dfs, tokens_df = run_concurrently(
        spark,
        *(lambda f=f: f(spark, docs, corpus_dir) for _, f in corpus_pipeline.STAGES),
    )
    assert all(result.dtypes == docs.dtypes for result in cleaned_dfs)

    filtered_df, deduplicated_df, decontaminated_df, redacted_df = cleaned_dfs
    assert all(text.strip() for (text,) in collect_sorted_rows(filtered_df, "text"))
    assert collect_sorted_rows(deduplicated_df) == collect_sorted_rows(docs)[::2]
    assert collect_sorted_rows(decontaminated_df) == collect_sorted_rows(docs)
    assert collect_sorted_rows(redacted_df) == collect_sorted_rows(
        docs.withColumn("n_chars", length("text"))
    )
    assert tokens_df.count() == len(texts)


def test_queries_return_documented_counts_and_digests(spark, tmp_path):
    texts = ["é a@b.org 10.0.0.1", "a b", "<" + "x" * 201 + ">", None]
    corpus_dir = write_corpus(tmp_path, make_documents_df(spark, texts))
    query_fns = [
        queries.personal_data,
        queries.repeated_strings,
        queries.token_round_trip,
        queries.document_shards,
    ]
    pii_rows, repetition_rows, token_rows, shard_rows = run_concurrently(
        spark,
        *(lambda f=f: collect_sorted_rows(f(spark, corpus_dir)) for f in query_fns),
    )

    spans = "email:2:9,ip:10:18"
    assert pii_rows[::3] == [
        (0, 1, 1, 0, 0, sha256(spans), spans, 0),
        (3, 0, 0, 0, 0, sha256(""), "", 0),
    ]
    assert repetition_rows[2:] == [
        (2, 203, 201, 1, sha256("<>")),
        (3, 0, 0, 0, sha256("")),
    ]
    assert token_rows[1::2] == [
        (1, 2, sha256("64,275"), sha256("a b")),
        (3, 0, sha256(""), sha256("")),
    ]
    assert [row[:4] for row in shard_rows[::3]] == [
        (0, 27, zlib.crc32(texts[0].encode()), "bytes"),
        (3, 8, 0, "bytes"),
    ]
