-- The cleaned records of the catalogue and of its later extract.
-- uses: text_rules
SELECT
    later, src_ord,
    CASE WHEN COLUMNS('_(id|code|name|no|desc)$') NOT IN markers
          AND trim(COLUMNS('_(id|code|name|no|desc)$'), spaces) NOT IN padded_markers
         THEN trim(COLUMNS('_(id|code|name|no|desc)$'), spaces) END
FROM (SELECT false AS later, * FROM raw_articles UNION ALL SELECT true, * FROM article_updates), text_rules
