-- uses: dim_articles
WITH RECURSIVE described AS (
    SELECT article_id, product_code, translate(length(prod_name) || ':' || prod_name || product_type_name,
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name_and_type
    FROM dim_articles
), links AS (
    SELECT x.article_id AS a, y.article_id AS b FROM described AS x JOIN described AS y USING (product_code)
    UNION SELECT x.article_id, y.article_id FROM described AS x JOIN described AS y USING (name_and_type)
), reached AS (
    SELECT article_id AS origin, article_id AS relative_id FROM described
    UNION SELECT origin, b FROM reached JOIN links ON a = relative_id
)
SELECT origin AS article_id, min(relative_id) AS family_id, count(*) AS family_size,
    count(DISTINCT product_code) AS product_count
FROM reached JOIN described ON described.article_id = relative_id
GROUP BY origin
