-- Every cell of the three staging tables' source columns, as text.
-- uses: stage_articles, stage_customers, staged_lines
SELECT 'articles' AS source, src_ord, column_name, cell
FROM stage_articles UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (src_ord))))
UNION ALL
SELECT 'customers', src_ord, column_name, cell
FROM (SELECT src_ord, COLUMNS(* EXCLUDE (src_ord))::VARCHAR FROM stage_customers)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (src_ord))))
UNION ALL
SELECT 'transactions', src_ord, column_name, cell
FROM (SELECT src_ord, COLUMNS(* EXCLUDE (src_ord))::VARCHAR FROM staged_lines)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (src_ord))))
