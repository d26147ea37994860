-- uses: fact_transactions
SELECT column_name, key_value, count(*) AS approx_count, (SELECT count(*) FROM fact_transactions) AS total_rows
FROM fact_transactions UNPIVOT (key_value FOR column_name IN (customer_id, article_id))
GROUP BY column_name, key_value
HAVING count(*) * 1000 >= (SELECT count(*) FROM fact_transactions)
