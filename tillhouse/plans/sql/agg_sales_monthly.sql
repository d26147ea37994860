-- uses: fact_transactions
SELECT
    transaction_ym, sales_channel_id, count(*) AS transaction_count,
    count(DISTINCT customer_id) AS customer_count, count(DISTINCT article_id) AS article_count,
    sum(price_amount) AS total_sales_amount,
    (((total_sales_amount * 1000000)::HUGEINT // transaction_count) * 0.000001)::DECIMAL(38,6) AS avg_price_amount
FROM fact_transactions
GROUP BY 1, 2
