-- uses: fact_transactions, dim_articles, dim_customers
SELECT
    'dim_articles' AS dimension_name, article_id AS key_value, count(*) AS transaction_count,
    sum(price_amount) AS total_sales_amount, min(transaction_date) AS first_date, max(transaction_date) AS last_date,
    (SELECT min(article_id) FROM dim_articles
     WHERE regexp_replace(article_id, '^[+-]?', '\0' || repeat('0', 10 - length(article_id))) = sold.article_id)
         AS near_match
FROM fact_transactions AS sold
WHERE article_id NOT IN (SELECT article_id FROM dim_articles)
GROUP BY article_id
UNION ALL
SELECT
    'dim_customers', customer_id, count(*), sum(price_amount), min(transaction_date), max(transaction_date),
    (SELECT min(customer_id) FROM dim_customers
     WHERE translate(customer_id, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
         = translate(sold.customer_id, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))
FROM fact_transactions AS sold
WHERE customer_id NOT IN (SELECT customer_id FROM dim_customers)
GROUP BY customer_id
