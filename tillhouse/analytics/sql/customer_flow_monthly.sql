-- uses: customer_months
SELECT transaction_ym, from_state, to_state, count(*) AS customer_count, sum(amount) AS total_sales_amount
FROM (
    SELECT *,
        CASE WHEN lines = 0 THEN 'idle' WHEN shop AND online THEN 'both' WHEN shop THEN 'shop'
             WHEN online THEN 'online' ELSE 'other' END AS to_state,
        lag(to_state, 1, 'new') OVER (PARTITION BY customer_id ORDER BY transaction_ym) AS from_state
    FROM customer_months
)
GROUP BY ALL
