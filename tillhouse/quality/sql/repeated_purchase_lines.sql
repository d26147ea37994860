-- uses: fact_transactions
SELECT
    transaction_date, customer_id, article_id, price, sales_channel_id,
    count(*) AS quantity, sum(price_amount) - min(price_amount) AS surplus_amount
FROM fact_transactions
GROUP BY ALL
HAVING count(*) > 1
