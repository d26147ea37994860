-- What the export of a full refresh holds per month.
-- uses: fact_transactions, dim_articles, dim_customers
SELECT
    transaction_ym, count(*) AS transaction_count, sum(price_amount) AS total_sales_amount,
    count(DISTINCT coalesce(sales_channel_id, 0)) AS channel_rows,
    count(DISTINCT sold.article_id) AS article_rows, count(DISTINCT sold.customer_id) AS customer_rows,
    count(DISTINCT dim_articles.article_id) AS known_articles,
    count(DISTINCT dim_customers.customer_id) AS known_customers
FROM fact_transactions AS sold LEFT JOIN dim_articles USING (article_id) LEFT JOIN dim_customers USING (customer_id)
GROUP BY ALL
