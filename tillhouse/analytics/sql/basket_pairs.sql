-- Every two articles that share a basket, with the number of baskets of both and of each.
-- uses: fact_transactions
WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY article_id) AS baskets
    FROM (SELECT DISTINCT customer_id, transaction_date, article_id FROM fact_transactions)
)
SELECT x.article_id AS article_a, y.article_id AS article_b, count(*) AS pair_baskets, x.baskets AS baskets_a,
    y.baskets AS baskets_b
FROM contents AS x JOIN contents AS y USING (customer_id, transaction_date)
WHERE x.article_id < y.article_id
GROUP BY ALL
