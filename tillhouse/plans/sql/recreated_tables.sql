-- uses: table_row_counts
SELECT table_name, CASE WHEN starts_with(table_name, 'dim_') THEN row_count END AS rows_before, 0::BIGINT AS rows_after
FROM table_row_counts
