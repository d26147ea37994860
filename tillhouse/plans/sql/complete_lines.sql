-- uses: typed_purchases
SELECT src_ord, sale_date AS t_dat, customer_id, article_id, price_value AS price, channel AS sales_channel_id
FROM typed_purchases
WHERE is_staged AND src_ord IS NOT NULL
