-- All purchase lines with their typed values beside the cleaned text, and whether they get staged.
-- uses: cleaned_purchases, text_rules
SELECT
    cleaned_purchases.*,
    CASE WHEN regexp_full_match(t_dat, date_pattern) AND t_dat NOT LIKE '0000%'
         THEN try_cast(split_part(t_dat, ' ', 1) AS DATE) END AS sale_date,
    coalesce(regexp_full_match(price, number_pattern), false) AS price_is_number,
    CASE WHEN price_is_number AND abs(try_cast(price AS DECIMAL(38,28))) <= 99999999.999999
         THEN try_cast(round(try_cast(price AS DECIMAL(38,28)), 10) AS DECIMAL(18,10)) END AS price_value,
    coalesce(regexp_full_match(sales_channel_id, number_pattern), false) AS channel_is_number,
    CASE WHEN channel_is_number
         THEN try_cast(trunc(try_cast(sales_channel_id AS DECIMAL(38,28))) AS UTINYINT)::SMALLINT END AS channel,
    sale_date IS NOT NULL AND customer_id IS NOT NULL AND article_id IS NOT NULL
        AND price_value IS NOT NULL AS is_staged
FROM cleaned_purchases, text_rules
