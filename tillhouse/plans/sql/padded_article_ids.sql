-- uses: cleaned_line_text
SELECT src_ord, article_id, regexp_replace(article_id, '^[+-]?', '\0' || repeat('0', 10 - length(article_id)))
    AS padded_id
FROM cleaned_line_text
