-- uses: typed_articles
SELECT src_ord, COLUMNS('^(colour_group_code|perceived_.*_id|.*_no)$') FROM typed_articles WHERE NOT later
