-- The fact once the feed is taken in.
-- uses: all_sales
SELECT * EXCLUDE (src_ord) FROM all_sales
QUALIFY transaction_ym > min(transaction_ym) OVER () AND transaction_ym < max(transaction_ym) OVER ()
