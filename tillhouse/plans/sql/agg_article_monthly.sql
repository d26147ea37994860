-- uses: export_wide_fact
SELECT
    transaction_ym, article_id, prod_name, product_group_name, product_type_name, colour_group_name,
    count(*) AS transaction_count, count(DISTINCT customer_id) AS customer_count,
    sum(price_amount) AS total_sales_amount
FROM export_wide_fact
GROUP BY ALL
