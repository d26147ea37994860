-- uses: customer_months
SELECT
    cohort_ym, (row_number() OVER in_cohort - 1)::INT AS months_since, count(*) AS cohort_size,
    count(*) FILTER (lines > 0) AS active_customers, active_customers / cohort_size AS retention,
    sum(amount) AS total_sales_amount, sum(sum(amount)) OVER in_cohort AS cumulative_amount
FROM customer_months
GROUP BY cohort_ym, transaction_ym
WINDOW in_cohort AS (PARTITION BY cohort_ym ORDER BY transaction_ym)
