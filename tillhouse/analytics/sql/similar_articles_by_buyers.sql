-- uses: fact_transactions
WITH bought AS (
    SELECT *, count(*) OVER (PARTITION BY article_id) AS buyers
    FROM (SELECT DISTINCT customer_id, article_id FROM fact_transactions)
    QUALIFY buyers >= 5
)
SELECT
    x.article_id AS article_a, y.article_id AS article_b, x.buyers AS buyers_a, y.buyers AS buyers_b,
    count(*) AS shared_buyers, count(*) / (x.buyers + y.buyers - count(*)) AS similarity
FROM bought AS x JOIN bought AS y USING (customer_id)
WHERE x.article_id < y.article_id
GROUP BY 1, 2, 3, 4
HAVING similarity >= 0.25
