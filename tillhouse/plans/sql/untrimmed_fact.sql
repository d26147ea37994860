-- uses: extract_sales
SELECT * EXCLUDE (src_ord) FROM extract_sales
