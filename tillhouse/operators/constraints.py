"""Database-style constraint checks. Parquet does not enforce constraints, so loads validate them before writing."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    when,
)

from tillhouse.functions.text import quoted
from tillhouse.session import run_concurrently
from tillhouse.tables import Table

logger = logging.getLogger(__name__)


class ConstraintError(ValueError):
    """Raised when rows violate a constraint of the target table."""


class Rule(NamedTuple):
    """A named constraint on one column, with the predicate that identifies violating rows."""

    column: str
    name: str
    broken: Column


def build_length_rules(table: Table) -> list[Rule]:
    """Build a `max_length` rule per length-limited column, counting characters only if the byte length is too high."""
    limits = [
        (field.name, quoted(field.name), field.max_length)
        for field in table.fields
        if field.max_length
    ]
    return [
        Rule(
            name,
            "max_length",
            expr(
                f"octet_length({quoted_name}) > {limit} AND length({quoted_name}) > {limit}"
            ),
        )
        for name, quoted_name, limit in limits
    ]


def count_violations(rows: DataFrame, rules: list[Rule]) -> DataFrame:
    """Return `column_name`, `rule` and the number of `violations` for every rule, computed in a single pass."""
    counts = rows.agg(
        array(*(count_if(rule.broken) for rule in rules)).alias("violations")
    )
    by_rule = arrays_zip(
        lit([rule.column for rule in rules]),
        lit([rule.name for rule in rules]),
        "violations",
    )
    return counts.select(inline(by_rule)).toDF("column_name", "rule", "violations")


def find_key_violations(rows: DataFrame, key: str) -> DataFrame:
    """Return `key_value`, `problem` and `row_count` for each duplicate (`repeated`) or null (`missing`) key."""
    is_null = isnull("key_value")
    return (
        rows.groupBy(col(key).alias("key_value"))
        .agg(count("*").alias("row_count"))
        .filter(is_null | (col("row_count") > 1))
        .select(
            "key_value",
            when(is_null, "missing").otherwise("repeated").alias("problem"),
            "row_count",
        )
    )


def enforce_primary_key(rows: DataFrame, table: Table) -> None:
    """Raise `ConstraintError` if the table has a primary key and it contains duplicates or nulls."""
    examples = find_key_violations(rows, table.key).take(3) if table.key else []
    if examples:
        details = ", ".join(
            f"{example.key_value!r} on {example.row_count} rows" for example in examples
        )
        raise ConstraintError(
            f"{table.name}: {table.key} must be unique and not null, but is {details}"
        )


def enforce_column_constraints(
    rows: DataFrame, table: Table, strict: bool = False
) -> None:
    """Raise on nulls in required columns. Overlong values raise if `strict`, or else log a warning and stay intact."""
    not_null_rules = [
        Rule(field.name, "not_null", isnull(field.name))
        for field in table.fields
        if field.required
    ]
    rules = not_null_rules + build_length_rules(table)
    failures = (
        [row for row in count_violations(rows, rules).collect() if row.violations]
        if rules
        else []
    )
    message = f"{table.name}: " + "; ".join(
        f"{r.violations} rows break {r.rule} of {r.column_name}" for r in failures
    )
    if any(strict or failure.rule == "not_null" for failure in failures):
        raise ConstraintError(message)
    if failures:
        logger.warning(message)


def enforce(rows: DataFrame, table: Table, strict: bool = False) -> None:
    """Run the table's primary key and column constraint checks concurrently."""
    run_concurrently(
        rows.sparkSession,
        lambda: enforce_primary_key(rows, table),
        lambda: enforce_column_constraints(rows, table, strict),
    )
