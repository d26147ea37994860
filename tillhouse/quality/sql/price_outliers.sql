-- uses: fact_transactions
WITH medians AS (
    SELECT article_id, list(price_amount ORDER BY price_amount)[(count(*) + 1) // 2] AS median_amount
    FROM fact_transactions
    WHERE price_amount > 0
    GROUP BY ALL
    HAVING count(*) >= 5
)
SELECT transaction_date, customer_id, article_id, sales_channel_id, price_amount, median_amount,
    CASE WHEN price_amount <= 0 THEN 'not_positive' WHEN price_amount > 5 * median_amount THEN 'high'
         WHEN 5 * price_amount < median_amount THEN 'low' END AS problem
FROM fact_transactions LEFT JOIN medians USING (article_id)
WHERE problem IS NOT NULL
