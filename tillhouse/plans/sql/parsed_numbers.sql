-- uses: typed_purchases
SELECT
    src_ord, CASE WHEN price_is_number THEN try_cast(price AS DOUBLE) END AS price,
    CASE WHEN channel_is_number THEN try_cast(sales_channel_id AS DOUBLE) END AS sales_channel_id
FROM typed_purchases
WHERE src_ord IS NOT NULL
