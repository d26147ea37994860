"""Encode a corpus to byte-level BPE token IDs and decode it back to text. Neither operation requires a shuffle."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, arrow_udf, coalesce, col

from tillhouse.llm.bpe_streams import END_OF_DOCUMENT, Decoder, Encoder, Vocabulary
from tillhouse.llm.tasks import map_texts, ship_package

# Number of characters or tokens passed to the encoder or decoder per call. Their working memory scales only with this.
WINDOW_SIZE = 1 << 20


@lru_cache(maxsize=4)
def load_vocabulary(
    filename: str = "byte_bpe_50k.json", directory: str | None = None
) -> Vocabulary:
    """Load a tokenizer file from `directory`, defaulting to `TOKENIZER_DIR`. Executors do not need the file."""
    return Vocabulary(Path(directory or os.environ["TOKENIZER_DIR"], filename))


def encode_documents(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    decode: bool = False,
    window: int = WINDOW_SIZE,
) -> DataFrame:
    """Tokenize each document in full, returning `doc_id` and `ids`, plus the round-trip `decoded` text if `decode`.

    The IDs match those of the `tokenizers` library: special tokens in the text are recognized, but none are added.
    Null or empty text produces no IDs, and malformed UTF-8 is read as U+FFFD. Each row is encoded independently.
    """
    broadcast_vocab = docs_df.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(doc_ids: pa.Array, texts: list[str]) -> dict[str, pa.Array]:
        ids = _encode_batch(texts, broadcast_vocab.value, window)
        return {"doc_id": doc_ids, "ids": ids} | (
            {"decoded": _decode_batch(ids, broadcast_vocab.value, window)}
            if decode
            else {}
        )

    schema = "doc_id long, ids array<int>" + (", decoded string" if decode else "")
    return map_texts(
        docs_df, col("doc_id").cast("long"), encode, schema, chunk_bytes=2 * WINDOW_SIZE
    )


def decode_documents(
    encoded_df: DataFrame, vocabulary: Vocabulary, window: int = WINDOW_SIZE
) -> DataFrame:
    """Decode each row's `ids`, including special tokens, and return `doc_id` and `text`.

    Null and unknown IDs are skipped, and a null or empty list gives an empty string. Malformed UTF-8 becomes U+FFFD.
    """
    ship_package(encoded_df.sparkSession)
    broadcast_vocab = encoded_df.sparkSession.sparkContext.broadcast(vocabulary)

    def decode(ids: pa.Array) -> pa.Array:
        return _decode_batch(ids, broadcast_vocab.value, window)

    non_null_ids = coalesce(array_compact(col("ids").cast("array<long>")), array())
    return encoded_df.select(
        "doc_id", arrow_udf(decode, "string")(non_null_ids).alias("text")
    )


def _windows(length: int, window: int) -> Iterator[tuple[slice, bool]]:
    """Yield `(slice, is_last)` for consecutive windows of a sequence. An empty sequence still yields one window."""
    return (
        (slice(start, start + window), start + window >= length)
        for start in range(0, max(length, 1), window)
    )


def _encode_batch(texts: list[str], vocabulary: Vocabulary, window: int) -> pa.Array:
    """Encode a batch of texts as a single stream, so windows stay full regardless of document length."""
    stream = END_OF_DOCUMENT.join([*texts, ""])
    encoder = Encoder(vocabulary)
    ids = np.concatenate(
        [
            encoder.feed(stream[chunk], is_last)
            for chunk, is_last in _windows(len(stream), window)
        ]
    )
    doc_ends = np.flatnonzero(ids == vocabulary.end_id)
    return pa.ListArray.from_arrays(
        np.append(0, doc_ends - np.arange(len(doc_ends))), np.delete(ids, doc_ends)
    )


def _decode_batch(id_lists: pa.Array, vocabulary: Vocabulary, window: int) -> pa.Array:
    decoder, texts = Decoder(vocabulary), []
    for ids in (row.values.to_numpy() for row in id_lists):
        texts.append(
            "".join(
                decoder.feed(ids[chunk], is_last)
                for chunk, is_last in _windows(len(ids), window)
            )
        )
    return pa.array(texts, pa.string())
