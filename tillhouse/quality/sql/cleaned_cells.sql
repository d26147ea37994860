-- Every cell of the three sources as cleaned text.
-- uses: stage_articles, cleaned_customers, cleaned_purchases
SELECT 'articles' AS source, src_ord, column_name, cell
FROM stage_articles UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (src_ord))))
UNION ALL
SELECT 'customers', src_ord, column_name, cell
FROM (SELECT * EXCLUDE (later, changed_at, age, age_text), age_text AS age FROM cleaned_customers WHERE NOT later)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (src_ord))))
UNION ALL
SELECT 'transactions', src_ord, column_name, cell
FROM (SELECT * EXCLUDE (line_id, file_name, closed_at) FROM cleaned_purchases WHERE src_ord IS NOT NULL)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (src_ord))))
