-- The cleaned text of all purchase lines: the extract's, with src_ord, and the feed's, once per line_id.
-- uses: text_rules
SELECT
    src_ord, line_id, file_name, closed_at,
    texts[1] AS t_dat, texts[2] AS customer_id, texts[3] AS article_id, texts[4] AS price, texts[5] AS sales_channel_id
FROM (
    SELECT src_ord, line_id, file_name, closed_at,
        [CASE WHEN v NOT IN markers AND trim(v, spaces) NOT IN padded_markers THEN trim(v, spaces) END
         FOR v IN [t_dat, customer_id, article_id, price, sales_channel_id]] AS texts
    FROM (SELECT * FROM raw_transactions UNION ALL BY NAME SELECT DISTINCT * FROM transaction_feed), text_rules
)
