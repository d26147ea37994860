-- uses: cleaned_cells, typed_purchases, cleaned_customers
SELECT 'raw_' || source AS table_name, column_name, cell AS source_value, count(*) AS row_count
FROM cleaned_cells
WHERE cell IS NOT NULL AND CASE
    WHEN column_name = 't_dat' THEN src_ord IN (SELECT src_ord FROM typed_purchases WHERE sale_date IS NULL)
    WHEN column_name = 'price' THEN src_ord IN (SELECT src_ord FROM typed_purchases WHERE NOT price_is_number)
    WHEN column_name = 'sales_channel_id'
        THEN src_ord IN (SELECT src_ord FROM typed_purchases WHERE coalesce(channel, 0) = 0)
    WHEN column_name = 'age' THEN src_ord IN (SELECT src_ord FROM cleaned_customers WHERE NOT later
        AND coalesce(age, 0) = 0)
    WHEN regexp_matches(column_name, '^(fn|active|colour_group_code|perceived_.*_id|.*_no)$')
        THEN try_cast(regexp_extract(cell, '^[+-]?[0-9]+$') AS INT) IS NULL
    END
GROUP BY ALL
