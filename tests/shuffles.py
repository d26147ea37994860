"""Helpers for inspecting the shuffles in a query plan."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

from pyspark.sql import DataFrame


def get_plan_text(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def get_shuffled_columns(df: DataFrame) -> list[set[str]]:
    """Return the input column names of each shuffle in the plan."""
    exchange_inputs = re.findall(
        r"\(\d+\) Exchange\nInput \[\d+]: \[(.*)]", get_plan_text(df)
    )
    return [set(re.findall(r"(\w+)#\d+", columns)) for columns in exchange_inputs]


def shuffles_as_text(df: DataFrame, key: str, beside: str) -> bool:
    """Return whether any shuffle containing the column `beside` also contains `key` with a type other than long."""
    exchange_inputs = re.findall(r"\(\d+\) Exchange\nInput (.*)", get_plan_text(df))
    return any(
        f"{beside}#" in columns and re.search(rf"\b{key}#\d+\b", columns)
        for columns in exchange_inputs
    )
