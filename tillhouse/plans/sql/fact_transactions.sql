-- uses: extract_sales
SELECT * EXCLUDE (src_ord) FROM extract_sales
QUALIFY transaction_ym > min(transaction_ym) OVER () AND transaction_ym < max(transaction_ym) OVER ()
