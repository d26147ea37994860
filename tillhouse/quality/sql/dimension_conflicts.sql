-- uses: staged_cells
SELECT
    'stg_' || source AS table_name, ids.cell AS key_value, cells.column_name, count(*) AS record_count,
    count(DISTINCT [cells.cell]) AS value_count, first(cells.cell ORDER BY src_ord) AS kept_value
FROM staged_cells AS ids JOIN staged_cells AS cells USING (source, src_ord)
WHERE source != 'transactions' AND ids.column_name IN ('article_id', 'customer_id') AND ids.cell IS NOT NULL
GROUP BY 1, 2, 3
HAVING value_count > 1
