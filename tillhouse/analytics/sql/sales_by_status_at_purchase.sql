-- uses: fact_transactions, customer_history
SELECT
    transaction_ym, club_member_status, fashion_news_frequency,
    count(*) AS transaction_count, count(DISTINCT sold.customer_id) AS customer_count,
    sum(price_amount) AS total_sales_amount
FROM fact_transactions AS sold
    LEFT JOIN customer_history AS history ON history.customer_id = sold.customer_id
        AND coalesce(valid_from <= transaction_date, true) AND coalesce(transaction_date < valid_to, true)
GROUP BY ALL
