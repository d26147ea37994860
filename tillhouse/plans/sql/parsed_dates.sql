-- uses: typed_purchases
SELECT src_ord, raw_transactions.t_dat, sale_date AS parsed_date FROM raw_transactions
    JOIN typed_purchases USING (src_ord)
