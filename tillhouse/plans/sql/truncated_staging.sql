-- uses: table_row_counts
SELECT table_name, row_count AS rows_before, 0::BIGINT AS rows_after FROM table_row_counts
    WHERE starts_with(table_name, 'stg_')
