-- uses: fact_transactions
WITH found AS (
    SELECT column_name, lookup_value, count(*) AS row_count, sum(price_amount) AS total_sales_amount,
        CASE WHEN column_name = 'sales_channel_id' THEN lpad(lookup_value, 3, '0') ELSE lookup_value END AS sort_key
    FROM (
        SELECT transaction_date::VARCHAR AS transaction_date, transaction_ym, customer_id, article_id,
            sales_channel_id::VARCHAR AS sales_channel_id, price_amount
        FROM fact_transactions
    ) UNPIVOT (lookup_value FOR column_name IN (COLUMNS(* EXCLUDE (price_amount))))
    GROUP BY 1, 2
)
SELECT column_name, probe, lookup_value, row_count, total_sales_amount
FROM found, (VALUES ('commonest', -1), ('rarest', 1)) AS probes(probe, direction)
QUALIFY row_number() OVER (PARTITION BY column_name, probe ORDER BY row_count * direction, sort_key) = 1
