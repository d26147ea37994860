"""Check that model and search results are not truncated, using brute force or data with a known answer."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from tests.support import make_df, collect_sorted_rows
from tillhouse.analytics.baskets import similar_by_buyers
from tillhouse.functions import coerce_numeric
from tillhouse.models.recommendations import recommend


def test_recommendations_match_the_brute_force_top_twelve(spark):
    rng = random.Random(1)
    section_by_article = {f"a{n:03d}": f"s{max(n - 80, 0) // 4}" for n in range(280)}
    pairs = (
        (f"c{n}", article)
        for n in range(40)
        for article in rng.sample(list(section_by_article), 1 + 7 * n)
    )
    days_since_purchase = {pair: rng.randrange(60) for pair in pairs}
    article_demand = Counter()
    section_demand = Counter()
    articles_by_customer = defaultdict(set)
    for (customer, article), days_ago in days_since_purchase.items():
        article_demand[article] += 0.5 ** (days_ago / 14)
        section_demand[section_by_article[article]] += 0.5 ** (days_ago / 14)
        articles_by_customer[customer].add(article)

    expected = []
    for customer, purchased in sorted(articles_by_customer.items()):
        section_counts = Counter(map(section_by_article.get, purchased))
        scores = {
            article: section_counts[section_by_article[article]]
            / len(purchased)
            * demand
            / section_demand[section_by_article[article]]
            or -1 - demand_rank
            for demand_rank, (article, demand) in enumerate(
                article_demand.most_common()
            )
            if article not in purchased
        }
        expected += [
            (customer, rank, *scored_article)
            for rank, scored_article in enumerate(Counter(scores).most_common(12), 1)
        ]

    purchases = [(*pair, days_ago) for pair, days_ago in days_since_purchase.items()]
    history_df = make_df(
        spark, "customer_id string, article_id string, days_ago int", purchases
    )
    actual = collect_sorted_rows(
        recommend(
            history_df,
            make_df(
                spark,
                "article_id string, section_name string",
                section_by_article.items(),
            ),
        )
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx([row[3] for row in expected])


@pytest.mark.parametrize(
    ("resellers", "buyers", "articles"), [(2, 6, 100_000), (4, 12, 50_000)]
)
def test_resellers_who_bought_everything_cause_no_quadratic_work(
    spark, resellers, buyers, articles
):
    # Articles 0 and 1 also share one non-reseller buyer, so they meet the threshold only if resellers are counted.
    buyer_expr = f"CASE WHEN place < {resellers} THEN -1 - place WHEN id = {2 * buyers - 1} THEN place ELSE id END"
    purchases_df = spark.range(articles * buyers).selectExpr(
        "id", f"id % {buyers} AS place", f"id DIV {buyers} AS article"
    )
    pairs_df = similar_by_buyers(
        purchases_df.selectExpr(
            "string(article) AS article_id", f"string({buyer_expr}) AS customer_id"
        )
    )
    assert collect_sorted_rows(pairs_df.drop("similarity")) == [
        ("0", "1", buyers, buyers, resellers + 1)
    ]


def test_coerce_numeric_parses_extreme_magnitudes(spark):
    df = make_df(
        spark,
        "text string",
        [("4.2e11",), (" -1e300 ",), ("1e-99999999",), ("1d",), ("Infinity",)],
    )
    assert collect_sorted_rows(df.select(coerce_numeric("text"))) == [
        (None,),
        (None,),
        (-1e300,),
        (0.0,),
        (4.2e11,),
    ]
