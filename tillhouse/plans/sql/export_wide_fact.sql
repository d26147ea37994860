-- uses: fact_transactions, dim_articles, dim_customers
SELECT
    fact_transactions.*, prod_name, product_group_name, product_type_name, colour_group_name,
    age, club_member_status, fashion_news_frequency
FROM fact_transactions LEFT JOIN dim_articles USING (article_id) LEFT JOIN dim_customers USING (customer_id)
