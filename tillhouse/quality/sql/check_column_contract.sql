-- uses: source_columns, cleaned_cells, typed_purchases, cleaned_customers, text_rules
WITH limits AS (
    SELECT source, column_name,
        CASE WHEN column_name IN ('article_id', 'product_code', 'index_code', 'fn', 'active') THEN 20
             WHEN column_name IN ('customer_id', 'club_member_status', 'fashion_news_frequency', 'postal_code') THEN 100
             WHEN ends_with(column_name, '_name') THEN 255
             WHEN source = 'articles' AND column_name != 'detail_desc' THEN 50 END AS longest
    FROM source_columns
), purchases AS (
    SELECT * FROM typed_purchases WHERE src_ord IS NOT NULL
)
SELECT 'raw_' || source AS table_name, column_name, 'max_length' AS rule,
    count(*) FILTER (length(cell) > longest) AS violations
FROM limits LEFT JOIN cleaned_cells USING (source, column_name)
WHERE longest IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT 'raw_' || source, column_name, 'not_null', count(src_ord) - count(cell)
FROM source_columns LEFT JOIN cleaned_cells USING (source, column_name)
WHERE column_name IN ('article_id', 'customer_id')
GROUP BY ALL
UNION ALL SELECT 'raw_transactions', 't_dat', 'not_null', count(*) FROM purchases WHERE sale_date IS NULL
UNION ALL SELECT 'raw_transactions', 'price', 'not_null', count(*) FROM purchases WHERE NOT price_is_number
UNION ALL SELECT 'raw_transactions', 'price', 'range', count(*) FROM purchases WHERE price_is_number
    AND price_value IS NULL
UNION ALL SELECT 'raw_transactions', 'sales_channel_id', 'range', count(*) FROM purchases WHERE channel_is_number
    AND channel IS NULL
UNION ALL
SELECT 'raw_customers', 'age', 'range', count(*)
FROM cleaned_customers, text_rules
WHERE NOT later AND age IS NULL AND regexp_full_match(age_text, number_pattern)
