-- uses: source_columns, staged_cells
WITH sizes(source, raw_count, clean_count) AS (
    SELECT 'articles', count(*), count(*) FROM raw_articles
    UNION ALL SELECT 'customers', count(*), count(*) FROM raw_customers
    UNION ALL SELECT 'transactions', count(*), (SELECT count(*) FROM staged_lines) FROM raw_transactions
), profiled AS (
    SELECT * FROM source_columns
    UNION ALL VALUES ('transactions', 'batch_id', 6), ('transactions', 'row_num_in_batch', 7)
)
SELECT
    'stg_' || source AS table_name, column_name, column_no, raw_count, clean_count,
    count(src_ord) - count(cell) AS null_count, (count(src_ord) - count(cell)) / greatest(clean_count, 1) AS null_ratio
FROM profiled JOIN sizes USING (source) LEFT JOIN staged_cells USING (source, column_name)
GROUP BY source, column_name, column_no, raw_count, clean_count
