-- uses: extract_sales
SELECT src_ord, transaction_date AS t_dat, transaction_year, transaction_month, transaction_ym FROM extract_sales
