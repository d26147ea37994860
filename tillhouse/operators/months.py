"""Trim data to full calendar months.

An extract starts and ends on arbitrary days, so its first and last calendar months would show misleading drops in
every monthly report. Both are excluded, even when they happen to be complete.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_sub,
    explode,
    last_day,
    lit,
    sequence,
    trunc,
    when,
)

from tillhouse.functions import month_number, month_start

_EPOCH_MONTH_NUMBER = 1970 * 12


def get_date_bounds(df: DataFrame, date_col: str) -> DataFrame:
    """Return one row with `min_date` and `max_date`, both null if there are no dates."""
    return df.agg(F.min(date_col).alias("min_date"), F.max(date_col).alias("max_date"))


def get_full_month_range(bounds: DataFrame) -> DataFrame:
    """Return `keep_start_date` and `keep_end_date`, the inclusive range of the months strictly between the bounds."""
    return bounds.select(
        date_add(last_day("min_date"), 1).alias("keep_start_date"),
        date_sub(trunc("max_date", "month"), 1).alias("keep_end_date"),
    )


@dataclass(frozen=True)
class RetainedMonthRange:
    """The months retained in the fact table, as `month_number` values. Empty if `first_month` > `last_month`.

    The bounds appear in query plans as literals, so scans can skip data outside the range.
    """

    first_month: int
    last_month: int

    @classmethod
    def of(cls, df: DataFrame, date_col: str = "t_dat") -> RetainedMonthRange:
        date_range = get_full_month_range(get_date_bounds(df, date_col))
        first, last = date_range.select(
            month_number("keep_start_date"), month_number("keep_end_date")
        ).first()
        return (
            cls(_EPOCH_MONTH_NUMBER, _EPOCH_MONTH_NUMBER - 1)
            if first is None
            else cls(first, last)
        )

    @property
    def start(self) -> Column:
        return month_start(lit(self.first_month))

    @property
    def end(self) -> Column:
        return last_day(month_start(lit(self.last_month)))

    def contains(self, date_col: str) -> Column:
        return col(date_col).between(self.start, self.end)

    def each_day(self) -> Column:
        """Return a generator column that produces one row per day in the range."""
        return explode(when(self.start <= self.end, sequence(self.start, self.end)))

    def each_month(self) -> Column:
        """Return a generator column that produces one row per month number in the range."""
        return explode(
            when(
                self.start <= self.end,
                sequence(lit(self.first_month), lit(self.last_month)),
            )
        )


def trim_boundary_months(df: DataFrame, date_col: str = "t_dat") -> DataFrame:
    """Drop the rows in the earliest and latest calendar months."""
    return df.filter(RetainedMonthRange.of(df, date_col).contains(date_col))
