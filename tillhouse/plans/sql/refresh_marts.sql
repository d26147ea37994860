-- uses: extended_fact, dim_articles, append_fact_feed
SELECT
    transaction_ym, article_id, prod_name, product_group_name, product_type_name, colour_group_name,
    count(*) AS transaction_count, count(DISTINCT customer_id) AS customer_count,
    sum(price_amount) AS total_sales_amount, changed AS refreshed
FROM extended_fact LEFT JOIN dim_articles USING (article_id) JOIN append_fact_feed USING (transaction_ym)
GROUP BY ALL
