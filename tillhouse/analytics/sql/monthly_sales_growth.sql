-- uses: export_wide_fact, kept_months
WITH monthly AS (
    SELECT kept_months.transaction_ym, sold_groups.product_group_name, coalesce(sum(price_amount), 0) AS amount
    FROM kept_months
        JOIN (SELECT DISTINCT product_group_name FROM export_wide_fact) AS sold_groups ON true
        LEFT JOIN export_wide_fact AS sold ON sold.transaction_ym = kept_months.transaction_ym
            AND sold.product_group_name IS NOT DISTINCT FROM sold_groups.product_group_name
    GROUP BY ALL
)
SELECT
    transaction_ym, product_group_name, amount AS total_sales_amount,
    amount::DOUBLE / nullif(sum(amount) OVER (PARTITION BY transaction_ym), 0) AS month_share,
    (amount - lag(amount) OVER in_group)::DOUBLE / nullif(abs(lag(amount) OVER in_group), 0) AS growth_on_month,
    (amount - lag(amount, 12) OVER in_group)::DOUBLE / nullif(abs(lag(amount, 12) OVER in_group), 0) AS growth_on_year
FROM monthly
WINDOW in_group AS (PARTITION BY product_group_name ORDER BY transaction_ym)
