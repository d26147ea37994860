-- uses: typed_purchases, rejected_transactions
SELECT * FROM (
    SELECT
        src_ord,
        coalesce(sale_date, CASE WHEN regexp_full_match(typed.t_dat, '\d\d/\d\d/\d{4}|\d{4}/\d\d/\d\d')
                                 THEN try_strptime(typed.t_dat, ['%d/%m/%Y', '%Y/%m/%d'])::DATE END) AS t_dat,
        typed.customer_id,
        regexp_replace(typed.article_id, '^[+-]?', '\0' || repeat('0', 10 - length(typed.article_id))) AS article_id,
        coalesce(price_value, CASE WHEN regexp_full_match(typed.price, '[+-]?\d+,\d+')
                                   THEN try_cast(replace(typed.price, ',', '.') AS DECIMAL(18,10)) END) AS price,
        channel AS sales_channel_id, reasons
    FROM typed_purchases AS typed JOIN rejected_transactions USING (src_ord)
)
WHERE t_dat IS NOT NULL AND customer_id IS NOT NULL AND article_id IS NOT NULL AND price IS NOT NULL
