-- uses: fact_transactions, full_month_range
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY basket_count) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY total_sales_amount) - 1) // count(*) OVER ())::INT AS spend_score
FROM (
    SELECT customer_id, min(keep_end_date - transaction_date)::INT AS recency_days,
        count(DISTINCT transaction_date) AS basket_count, sum(price_amount) AS total_sales_amount
    FROM fact_transactions, full_month_range
    GROUP BY ALL
)
