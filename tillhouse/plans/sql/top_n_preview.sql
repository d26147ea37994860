-- uses: agg_sales_monthly
SELECT (row_number() OVER (ORDER BY transaction_ym, sales_channel_id NULLS FIRST))::INT AS row_no, *
FROM agg_sales_monthly
QUALIFY row_no <= 10
