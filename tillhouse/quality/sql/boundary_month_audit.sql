-- uses: extract_sales, date_bounds, kept_days
WITH months AS (
    SELECT unnest(generate_series(date_trunc('month', min_date), max_date, INTERVAL 1 MONTH))::DATE AS month_start
    FROM date_bounds
)
SELECT
    left(month_start::VARCHAR, 7) AS transaction_ym, count(transaction_date) AS staged_rows,
    coalesce(sum(price_amount), 0) AS staged_amount, count(DISTINCT transaction_date)::INT AS days_with_sales,
    (day(last_day(month_start)) - count(DISTINCT transaction_date))::INT AS days_without_sales,
    min(transaction_date) AS first_date, max(transaction_date) AS last_date,
    month_start IN (SELECT * FROM kept_days) AS kept
FROM months LEFT JOIN extract_sales ON date_trunc('month', transaction_date) = month_start
GROUP BY month_start
