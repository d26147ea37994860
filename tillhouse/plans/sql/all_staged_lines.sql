-- The staged lines of the extract and the feed.
-- uses: typed_purchases
SELECT
    src_ord, line_id, sale_date AS t_dat, customer_id,
    regexp_replace(article_id, '^[+-]?', '\0' || repeat('0', 10 - length(article_id))) AS article_id,
    price_value AS price, channel AS sales_channel_id
FROM typed_purchases
WHERE is_staged
