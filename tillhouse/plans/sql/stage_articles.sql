-- stg_articles, but for its load time.
-- uses: cleaned_articles
SELECT * EXCLUDE (later) FROM cleaned_articles WHERE NOT later
