-- Rows, nulls and distinct values of every staged source column.
-- uses: source_columns, staged_cells
SELECT
    'stg_' || source AS table_name, column_name, count(src_ord) AS row_count,
    count(src_ord) - count(cell) AS null_count, count(DISTINCT cell) AS distinct_count
FROM source_columns LEFT JOIN staged_cells USING (source, column_name)
GROUP BY ALL
