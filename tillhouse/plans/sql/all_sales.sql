-- The staged lines of the extract and the feed in fact form, with no month trimmed.
-- uses: all_staged_lines
SELECT
    src_ord, t_dat AS transaction_date, customer_id, article_id,
    round(staged.price, 6)::DECIMAL(18,10) AS price,
    round(round(staged.price, 6)::DECIMAL(30,6) * 1000, 2)::DECIMAL(18,2) AS price_amount,
    nullif(sales_channel_id, 0)::SMALLINT AS sales_channel_id,
    year(t_dat)::INT AS transaction_year, month(t_dat)::INT AS transaction_month,
    left(t_dat::VARCHAR, 7) AS transaction_ym
FROM all_staged_lines AS staged
