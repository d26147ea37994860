-- uses: typed_articles
SELECT * EXCLUDE (later, src_ord) FROM typed_articles
WHERE NOT later AND article_id IS NOT NULL
QUALIFY src_ord = min(src_ord) OVER (PARTITION BY article_id)
