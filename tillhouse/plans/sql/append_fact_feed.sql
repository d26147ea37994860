-- uses: fact_transactions, extended_fact
SELECT
    transaction_ym,
    (SELECT count(*) FROM fact_transactions WHERE transaction_ym = extended_fact.transaction_ym) AS rows_before,
    count(*) AS rows_after, count(DISTINCT customer_id) AS customer_count, sum(price_amount) AS total_sales_amount,
    count(*) != (SELECT count(*) FROM fact_transactions WHERE transaction_ym = extended_fact.transaction_ym) AS changed
FROM extended_fact
GROUP BY transaction_ym
