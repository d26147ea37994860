-- uses: fact_transactions
SELECT row_number() OVER (ORDER BY transaction_date, customer_id, article_id, price, sales_channel_id NULLS FIRST)
    AS row_no, *
FROM fact_transactions
QUALIFY row_no - count(*) OVER () // 2 BETWEEN 1 AND 200000
