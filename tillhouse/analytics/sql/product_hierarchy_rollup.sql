-- uses: fact_transactions, dim_articles
SELECT
    transaction_ym, (4 - bit_count(grouping(index_group_name, index_name, section_name, department_name)))::INT
        AS depth,
    index_group_name, index_name, section_name, department_name, count(*) AS transaction_count,
    count(DISTINCT customer_id) AS customer_count, count(DISTINCT article_id) AS article_count,
    sum(price_amount) AS total_sales_amount
FROM fact_transactions LEFT JOIN dim_articles USING (article_id)
GROUP BY transaction_ym, ROLLUP (index_group_name, index_name, section_name, department_name)
