-- uses: stage_articles, stage_customers, dim_articles, dim_customers
SELECT table_name, key_value, if(key_value IS NULL, 'missing', 'repeated') AS problem, count(*) AS row_count
FROM (
    SELECT 'stg_articles' AS table_name, article_id AS key_value FROM stage_articles
    UNION ALL SELECT 'dim_articles', article_id FROM dim_articles
    UNION ALL SELECT 'stg_customers', customer_id FROM stage_customers
    UNION ALL SELECT 'dim_customers', customer_id FROM dim_customers
)
GROUP BY table_name, key_value
HAVING count(*) > 1 OR key_value IS NULL
