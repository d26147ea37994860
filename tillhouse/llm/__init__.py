"""Corpus preprocessing for language model training: filtering, deduplication, redaction, tokenization and sharding.

Operators take a DataFrame of documents with an integer `doc_id` and a `text` column. Unless documented otherwise:

* null text is treated as empty, and text of any length is processed without truncation;
* each input row produces one output row, even if `doc_id` is null or duplicated, and empty input gives empty output;
* other columns are ignored, regardless of name. Operators that filter or rewrite documents pass them through unchanged.

Nothing else in the library depends on this package.
"""
