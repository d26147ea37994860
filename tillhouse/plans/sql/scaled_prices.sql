-- uses: staged_lines, extract_sales
SELECT src_ord, staged_lines.price AS staged_price, extract_sales.price, price_amount
FROM staged_lines JOIN extract_sales USING (src_ord)
