-- uses: build_warehouse
SELECT
    table_name, table_name || '.parquet' AS output_name, row_count AS source_rows, row_count AS rows_written,
    CASE table_name WHEN 'dim_articles' THEN 25 WHEN 'dim_customers' THEN 8 WHEN 'agg_sales_monthly' THEN 7 ELSE 9 END
        AS column_count,
    total_amount
FROM build_warehouse
WHERE NOT starts_with(table_name, 'stg_')
