-- The true values of what approx_column_cardinality estimates.
-- uses: source_columns, cleaned_cells
SELECT
    'raw_' || source AS table_name, column_name, count(cell) AS filled_count,
    min(length(cell))::INT AS min_length, max(length(cell))::INT AS max_length, count(DISTINCT cell) AS distinct_count
FROM source_columns LEFT JOIN cleaned_cells USING (source, column_name)
GROUP BY ALL
