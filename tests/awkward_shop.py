"""Small retail extracts that cover edge cases. All values, including the corrupt ones, are synthetic."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

from tillhouse.tables import ARTICLE_CODES, ARTICLE_COLUMNS

MISSING_VALUES = [None, "", " ", "NA", "n/a", " None\t", "<NA>"]
EDGE_CASE_DATES = [
    "2023-2-3",
    " 2023-03-05 9:5:7　",
    "2023-02-29",
    "2023-03-05 24:00:00",
]
EDGE_CASE_DATES += ["05/03/2023", "2023", "0000-01-01"]
EDGE_CASE_PRICES = [
    "0",
    "-0.02",
    "1.5e-2",
    "+.03",
    "0.0123449996",
    "99999999.999999",
    "99999999.9999991",
    "4e11",
    "1d",
    "9.",
]
EDGE_CASE_PRICES += ["0,015", "1,000,5"]
EDGE_CASE_CHANNELS = ["0", "2.0", "02", "200", "256", "-1", "-0.5", "web", "10"]
EDGE_CASE_AGES = ["25.0", "33.7", "3e1", "0", "-4", "999", "adult", "2147483648"]
EDGE_CASE_CODES = ["09", "-1", "612.0", "x612", "2147483648", "7" * 60]
CUSTOMERS = [f"c{number:02d}" for number in range(40)] + ["C01", " NA ", "x" * 101]
ARTICLES = [f"{number:010d}" for number in range(1, 40)] + [
    "41",
    "-12",
    "\xa07",
    "é" * 21,
]


def build_edge_case_extracts() -> dict[str, list]:
    rng = random.Random(5)

    def add_noise(value: str, edge_cases: list[str] | tuple = ()) -> str | None:
        return (
            value if rng.random() < 0.88 else rng.choice([*edge_cases, *MISSING_VALUES])
        )

    def make_transaction(day: date, customer_id: str | None = None) -> tuple:
        buyer_id = customer_id or rng.choice(
            ["till", rng.choice(CUSTOMERS), rng.choice(CUSTOMERS)]
        )
        article_id = rng.choice(ARTICLES[: rng.choice([4, 12, len(ARTICLES)])])
        price = rng.choice(["0.01", "0.02", "0.05", "0.0333333333333"])
        channel = rng.choice("12")
        values = (
            add_noise(str(day), EDGE_CASE_DATES),
            add_noise(buyer_id),
            add_noise(article_id),
            add_noise(price, EDGE_CASE_PRICES),
        )
        return (*values, add_noise(channel, EDGE_CASE_CHANNELS))

    def make_article(article_id: str) -> tuple:
        record = {
            name: add_noise(rng.choice(["Red", "red", "Blue"]))
            for name in ARTICLE_COLUMNS
        }
        record |= {
            code: add_noise(rng.choice("129"), EDGE_CASE_CODES)
            for code in ARTICLE_CODES
        }
        record |= {
            "article_id": add_noise(article_id),
            "product_code": add_noise(str(rng.randrange(45))),
            "prod_name": add_noise(
                rng.choice(["Anna", "ANNA", "Éva", "éva", "Bo", "Cy", "Di"]),
                ["n" * 256],
            ),
            "product_type_name": add_noise(
                rng.choice(["Top", "top", "Sock", "Hat", "Bag", "🧵", "～"])
            ),
            "detail_desc": add_noise('Soft, "easy"\nknit \\ 柔軟'),
        }
        return tuple(record.values())

    def make_customer(customer_id: str) -> tuple:
        flags = [rng.choice([None, "1", "1", "1.0", "01", "yes"]) for _ in range(2)]
        status = add_noise(rng.choice(["ACTIVE", "active", "LEFT"]))
        news_frequency = add_noise(rng.choice(["NONE", "Weekly"]))
        return (
            add_noise(customer_id),
            *flags,
            status,
            news_frequency,
            add_noise(str(rng.randint(18, 70)), EDGE_CASE_AGES),
            add_noise("000"),
        )

    # Fifteen months of data, with no transactions in June.
    days = [
        day
        for n in range(0, 440, 2)
        if (day := date(2023, 1, 20) + timedelta(n)).month != 6
    ]
    transactions = [make_transaction(day) for day in days for _ in range(4)]
    transactions += [
        make_transaction(day, buyer_id)
        for day, buyer_id in zip(days[::5], CUSTOMERS * 2)
        for _ in range(7)
    ]
    transactions += [("2023-04-03", "c03", "0000000002", "0.02", "1")] * 30
    for buyer_id, size in (("reseller1", 300), ("reseller2", 270), ("reseller3", 20)):
        transactions += [
            ("2023-08-08", buyer_id, str(n * (1 if n < 25 else size)), "0.01", "2")
            for n in range(size)
        ]
    # The earliest and latest dates are on rejected rows, so they must not affect the date range of the valid rows.
    transactions += [
        ("2021-05-05", None, "1", "0.1", "1"),
        ("2026-05-05", "c01", "1", "free", "1"),
    ]

    feed_days = [date(2024, 4, 5) + timedelta(n) for n in range(0, 70, 3)]
    # The customer key is skewed: here and above, one shared account gets a third of the randomly assigned transactions.
    feed = [
        (
            9_000 + 7 * n,
            f"drop-{day}.csv",
            datetime(day.year, day.month, day.day, 23),
            *make_transaction(day - timedelta(days_late)),
        )
        for n, (day, days_late) in enumerate(
            (day, days_late) for day in feed_days for days_late in (0, 0, 1, 2, 300)
        )
    ]
    midnight = datetime(2023, 4, 3)
    update_times = [
        None,
        midnight,
        midnight + timedelta(seconds=1),
        datetime(2023, 9, 1, 12),
        datetime(2024, 1, 1),
    ]
    customers = [
        make_customer(key)
        for key in ["till", "idle", *CUSTOMERS[:-5], *CUSTOMERS[-2:], *CUSTOMERS[:8]]
    ]
    customer_updates = [
        *customers[:12],
        *customers[:12],
        *(make_customer(key) for key in ["new", "till", *CUSTOMERS[:6]] * 4),
    ]
    articles = [make_article(key) for key in [*ARTICLES[1:], *ARTICLES[1:8], "unsold"]]

    def number_and_shuffle(rows: list[tuple]) -> list[tuple]:
        sequence_numbers = sorted(
            rng.sample(range(-(2**22), 2**22), len(rows) - 2)
        ) + [2**40, 2**62]
        numbered_rows = [
            (sequence_number, *row)
            for sequence_number, row in zip(sequence_numbers, rows)
        ]
        return rng.sample(numbered_rows, len(numbered_rows))

    return {
        "raw_transactions": number_and_shuffle(transactions),
        "raw_articles": number_and_shuffle(articles + articles[:3]),
        "raw_customers": number_and_shuffle(customers + customers[:3]),
        "transaction_feed": feed + feed[10:30] + feed[:1] * 3,
        "customer_updates": number_and_shuffle(
            [(rng.choice(update_times), *record) for record in customer_updates]
        ),
        "article_updates": number_and_shuffle(
            articles[:10]
            + [make_article(key) for key in [*ARTICLES[8:20], "new", "new"]]
        ),
    }
