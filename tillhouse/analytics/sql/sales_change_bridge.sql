-- uses: fact_transactions, dim_articles, kept_months
WITH sold AS (
    SELECT month_no, article_id, count(*) AS pieces, sum(price_amount) AS amount
    FROM fact_transactions JOIN kept_months USING (transaction_ym)
    GROUP BY ALL
), compared AS (
    SELECT month_no, article_id, earlier.amount AS was, later.amount AS became,
        (earlier.amount * 100)::HUGEINT * (later.pieces - earlier.pieces) AS cents,
        (sign(cents) * ((2 * abs(cents) + earlier.pieces) // (2 * earlier.pieces)) * 0.01)::DECIMAL(30,2) AS volume
    FROM sold AS later
        FULL JOIN (SELECT * REPLACE (month_no + 12 AS month_no) FROM sold) AS earlier USING (month_no, article_id)
)
SELECT
    transaction_ym, product_group_name,
    coalesce(sum(was), 0) AS previous_amount, coalesce(sum(became), 0) AS total_sales_amount,
    coalesce(sum(became) FILTER (was IS NULL), 0) AS gained_effect,
    coalesce(-sum(was) FILTER (became IS NULL), 0) AS lost_effect,
    coalesce(sum(volume), 0) AS volume_effect, coalesce(sum(became - was - volume), 0) AS price_effect
FROM compared JOIN kept_months USING (month_no) LEFT JOIN dim_articles USING (article_id)
WHERE month_no > 12
GROUP BY ALL
