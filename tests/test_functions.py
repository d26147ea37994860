"""Test column functions against Python reference implementations. The corrupt values are synthetic."""

from __future__ import annotations

import random
import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import lit

from tests.support import configured, make_df
from tillhouse import functions
from tillhouse.functions.money import PRICE_LIMIT
from tillhouse.functions.text import MISSING_MARKERS

WHITESPACE_CHARS = [chr(code) for code in range(0x3001) if chr(code).isspace()]


@pytest.fixture(
    params=[("true", "UTC"), ("false", "Pacific/Kiritimati")], ids=["ansi", "legacy"]
)
def apply(request, spark):
    """Evaluate an expression on column `v` for each value, with ANSI mode on and off in widely separated time zones."""

    def evaluate(expression, values, dtype="string"):
        df = make_df(spark, f"v {dtype}", [(value,) for value in values]).repartition(1)
        return dict(df.select("v", expression).collect())

    with configured(
        spark,
        dict(
            zip(["spark.sql.ansi.enabled", "spark.sql.session.timeZone"], request.param)
        ),
    ):
        yield evaluate


def generate_random_strings(
    tokens: list[str], max_tokens: int, count: int = 1500
) -> list[str]:
    rng = random.Random(1)
    return [
        "".join(rng.choices(tokens, k=rng.randint(1, max_tokens))) for _ in range(count)
    ]


def reference_clean_text(text):
    return (
        None
        if text in (None, *MISSING_MARKERS)
        or text.strip() in ("", "nan", "None", "<NA>")
        else text.strip()
    )


def number(text):
    match = re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?",
        reference_clean_text(text) or "",
    )
    return Decimal(match[0]) if match else None


def test_normalize_string_trims_unicode_whitespace_and_nulls_missing_markers(apply):
    values = [
        None,
        *MISSING_MARKERS,
        " NA ",
        "NONE",
        "\u200bx",
        "a\n b" + " " * 50_000 + "c ",
    ]
    values += [
        f"{space}a{space}" for space in WHITESPACE_CHARS
    ] + generate_random_strings([" ", "\n", "\u3000", "nan", "None", "é", "~", "a"], 4)
    assert apply(functions.normalize_string("v"), values) == {
        value: reference_clean_text(value) for value in values
    }


def test_zero_pad_id_preserves_leading_sign_and_never_truncates(apply):
    values = ["123456789", "12345678901", "-12", "+12", "-", "é🧵", "1-2"]
    assert apply(functions.zero_pad_id("v"), [None, *values]) == {
        None: None,
        **{v: v.zfill(10) for v in values},
    }


NUMBERS = [
    *generate_random_strings(["0", "1", "5", "99", ".", "-", "+", "e", " "], 6),
    *"1d NaN inf 1_0 0x1 ١ 0e50 1e-99999999 1e99999999 2147483647.9 2147483648 -2147483648.9 0.00000000005".split(),
    *("255." + "9" * 40, "0." + "0" * 10 + "4" + "9" * 40, "0" * 50 + "7"),
    *(
        "99999.99999999995",
        "12345.000000000049999",
        "0.012948453608247423",
        "123456.00000000005",
    ),
    *(f"{PRICE_LIMIT}", f"-{PRICE_LIMIT}{'0' * 40}1"),
]


def test_coerce_price_parses_exact_decimals_within_limit(apply):
    def reference_price(value):
        if value is not None and value.copy_abs() <= PRICE_LIMIT:
            return value.quantize(Decimal("1e-10"), ROUND_HALF_UP)
        return None

    assert apply(functions.coerce_price("v"), NUMBERS) == {
        text: reference_price(number(text)) for text in NUMBERS
    }
    assert apply(functions.is_number("v"), NUMBERS) == {
        text: number(text) is not None for text in NUMBERS
    }


def test_whole_number_truncates_fraction_and_returns_null_on_overflow(apply):
    def reference_int(value):
        return (
            int(value) if value is not None and -(2**31) - 1 < value < 2**31 else None
        )

    assert apply(functions.whole_number("v"), NUMBERS) == {
        text: reference_int(number(text)) for text in NUMBERS
    }


def test_try_int_accepts_only_integer_strings(apply):
    expected = {
        "12": 12,
        "-1": -1,
        "+09": 9,
        "1.0": None,
        "1e1": None,
        "": None,
        "2147483648": None,
        "1\n": None,
    }
    assert apply(functions.try_int("v"), expected) == expected


def test_coerce_date_requires_valid_date_in_expected_format(apply):
    def reference_date(text):
        for pattern in ("%Y-%m-%d", "%Y-%m-%d %H:%M:%S"):
            try:
                return datetime.strptime(text.strip(), pattern).date().isoformat()
            except ValueError:
                continue
        return None

    dates = "2020-02-29 2021-02-29 2020-1-5 2020-13-01 0001-01-01 0000-01-01 9999-12-31 20-01-05 2020 2020/01/05".split()
    suffixes = ["", "\x1f", " 9:5:7", " 24:00:00", " 23:59:60", "T10:00:00", " x"]
    values = [text + suffix for text in dates for suffix in suffixes]
    assert apply(functions.coerce_date("v").cast("string"), values) == {
        value: reference_date(value) for value in values
    }
    assert apply(functions.coerce_date("v", ["dd/MM/yyyy"]), [" 22/08/2023"]) == {
        " 22/08/2023": date(2023, 8, 22)
    }


def test_month_key_is_independent_of_time_zone(apply):
    expected = {
        date(1994, 12, 31): "1994-12",
        date(2024, 2, 1): "2024-02",
        date(987, 3, 4): "0987-03",
    }
    assert apply(functions.month_key("v"), expected, "date") == expected
    assert (
        apply(
            functions.month_key(functions.month_start(functions.month_number("v"))),
            expected,
            "date",
        )
        == expected
    )


def test_amounts_are_rounded_in_steps_and_averages_are_truncated(apply):
    amounts = {
        Decimal("0.0123449996"): Decimal("12.35"),
        Decimal("-0.0000045"): Decimal("-0.01"),
    }
    assert (
        apply(functions.scale_price("v")["price_amount"], amounts, "decimal(18,10)")
        == amounts
    )
    averages = {
        Decimal("2.00"): Decimal("0.666666"),
        Decimal("-2.00"): Decimal("-0.666666"),
    }
    assert (
        apply(functions.average_amount("v", lit(3)), averages, "decimal(38,2)")
        == averages
    )
