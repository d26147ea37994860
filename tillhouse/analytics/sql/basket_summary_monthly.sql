-- uses: fact_transactions
SELECT
    transaction_ym, count(*) AS basket_count, count(*) FILTER (articles = 1) AS single_article_baskets,
    count(*) FILTER (channels > 1) AS multi_channel_baskets, avg(lines) AS avg_lines, max(lines) AS max_lines,
    list(amount ORDER BY amount)[(count(*) + 1) // 2] AS median_value,
    list(amount ORDER BY amount)[(9 * count(*) + 9) // 10] AS p90_value
FROM (
    SELECT transaction_ym, customer_id, transaction_date, count(*) AS lines, sum(price_amount) AS amount,
        count(DISTINCT article_id) AS articles, count(DISTINCT sales_channel_id) AS channels
    FROM fact_transactions
    GROUP BY ALL
)
GROUP BY ALL
