-- uses: export_wide_fact
WITH weekly AS (
    SELECT article_id, product_group_name, date_trunc('week', transaction_date)::DATE AS week_start,
        count(*) AS quantity, sum(price_amount)::DOUBLE / count(*) AS price
    FROM export_wide_fact
    WHERE price_amount > 0
    GROUP BY ALL
), changes AS (
    SELECT later.product_group_name, ln(later.price / earlier.price) AS x, ln(later.quantity / earlier.quantity) AS y
    FROM weekly AS earlier JOIN weekly AS later ON later.article_id = earlier.article_id
        AND later.week_start = earlier.week_start + 7
)
SELECT
    product_group_name, count(*) AS observation_count,
    CASE WHEN var_pop(x) >= 1e-12 THEN regr_slope(y, x) END AS elasticity,
    CASE WHEN var_pop(x) >= 1e-12 THEN regr_intercept(y, x) END AS intercept
FROM changes
GROUP BY ALL
HAVING count(*) >= 30
