-- uses: fact_transactions, dim_articles
WITH totals AS (
    SELECT article_id, coalesce(sum(price_amount), 0) AS amount
    FROM fact_transactions FULL JOIN dim_articles USING (article_id)
    GROUP BY ALL
), ranked AS (
    SELECT article_id, row_number() OVER best_first AS sales_rank,
        sum(amount) OVER best_first AS so_far, sum(amount) OVER () AS total
    FROM totals
    WHERE amount > 0
    WINDOW best_first AS (ORDER BY amount DESC, article_id)
)
SELECT article_id, amount AS total_sales_amount, sales_rank, so_far::DOUBLE / total AS cumulative_share,
    CASE WHEN amount <= 0 THEN 'N' WHEN (so_far - amount) * 100 < total * 80 THEN 'A'
         WHEN (so_far - amount) * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM totals LEFT JOIN ranked USING (article_id)
