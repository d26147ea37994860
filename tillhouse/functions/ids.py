"""Compact binary encoding of string IDs for shuffles, since shuffle compression does not shrink hex strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tillhouse.functions.text import quoted


def pack_id(column: str) -> Column:
    """Losslessly encode any string as binary. Lowercase hex strings are packed to half their size."""
    col_sql = quoted(column)
    packed_sql = f"concat(X'01', unhex({col_sql}))"
    raw_sql = f"concat(X'00', binary({col_sql}))"
    return expr(
        f"IF(lower(hex(unhex({col_sql}))) = {col_sql}, {packed_sql}, {raw_sql})"
    ).alias(column)


def unpack_id(column: str) -> Column:
    """Decode a value produced by `pack_id` back to the original string."""
    tag_sql = f"substring({quoted(column)}, 1, 1)"
    payload_sql = f"substring({quoted(column)}, 2)"
    return expr(
        f"IF({tag_sql} = X'01', lower(hex({payload_sql})), string({payload_sql}))"
    ).alias(column)
