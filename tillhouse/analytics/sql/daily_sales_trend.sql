-- uses: fact_transactions, kept_days
WITH daily AS (
    SELECT kept_days.transaction_date, channels.sales_channel_id, count(customer_id) AS transaction_count,
        count(DISTINCT customer_id) AS customer_count, coalesce(sum(price_amount), 0) AS total_sales_amount
    FROM kept_days
        JOIN (SELECT DISTINCT sales_channel_id FROM fact_transactions) AS channels ON true
        LEFT JOIN fact_transactions AS sold ON sold.transaction_date = kept_days.transaction_date
            AND sold.sales_channel_id IS NOT DISTINCT FROM channels.sales_channel_id
    GROUP BY ALL
)
SELECT *,
    sum(total_sales_amount) OVER (in_channel RANGE INTERVAL 6 DAYS PRECEDING) AS amount_7d,
    sum(total_sales_amount) OVER (in_channel RANGE INTERVAL 27 DAYS PRECEDING) AS amount_28d,
    sum(total_sales_amount) OVER (PARTITION BY sales_channel_id, last_day(transaction_date) ORDER BY transaction_date)
        AS amount_mtd
FROM daily
WINDOW in_channel AS (PARTITION BY sales_channel_id ORDER BY transaction_date)
