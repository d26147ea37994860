-- The true values of what approx_rolling_customers estimates.
-- uses: fact_transactions, kept_days
SELECT
    kept_days.transaction_date,
    coalesce(sum(lines) FILTER (bought = kept_days.transaction_date), 0)::BIGINT AS transaction_count,
    count(DISTINCT customer_id) FILTER (bought > kept_days.transaction_date - 7) AS customers_7d,
    count(DISTINCT customer_id) FILTER (bought > kept_days.transaction_date - 30) AS customers_30d,
    count(DISTINCT customer_id) AS customers_365d
FROM kept_days
    LEFT JOIN (SELECT transaction_date AS bought, customer_id, count(*) AS lines FROM fact_transactions GROUP BY ALL)
        ON bought BETWEEN kept_days.transaction_date - 364 AND kept_days.transaction_date
GROUP BY kept_days.transaction_date
