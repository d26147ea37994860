-- uses: typed_articles, source_columns
WITH firsts AS (
    SELECT * EXCLUDE (src_ord) FROM typed_articles
    WHERE article_id IS NOT NULL
    QUALIFY src_ord = min(src_ord) OVER (PARTITION BY later, article_id)
), differing AS (
    SELECT article_id, column_name
    FROM (SELECT COLUMNS(* EXCLUDE (later))::VARCHAR FROM firsts)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (article_id))))
    GROUP BY ALL
    HAVING count(DISTINCT [cell]) > 1
), changes AS (
    SELECT article_id, string_agg(column_name, ',' ORDER BY column_no) AS changed_columns
    FROM differing JOIN source_columns USING (column_name)
    GROUP BY ALL
)
SELECT firsts.* EXCLUDE (later),
    CASE WHEN NOT later THEN 'untouched' WHEN count(*) OVER (PARTITION BY article_id) = 1 THEN 'inserted'
         WHEN changed_columns IS NULL THEN 'unchanged' ELSE 'updated' END AS outcome,
    changed_columns
FROM firsts LEFT JOIN changes USING (article_id)
QUALIFY later = max(later) OVER (PARTITION BY article_id)
