-- uses: agg_sales_monthly, agg_article_monthly, agg_customer_monthly, extended_fact
WITH held AS (
    SELECT mart_name, transaction_ym, count(*) AS n, sum(transaction_count)::BIGINT AS lines,
        sum(total_sales_amount) AS amount
    FROM (
        SELECT 'agg_sales_monthly' AS mart_name, * FROM agg_sales_monthly
        UNION ALL BY NAME SELECT 'agg_article_monthly' AS mart_name, * FROM agg_article_monthly
        UNION ALL BY NAME SELECT 'agg_customer_monthly' AS mart_name, * FROM agg_customer_monthly
    )
    GROUP BY ALL
), due AS (
    SELECT unnest(['agg_sales_monthly', 'agg_article_monthly', 'agg_customer_monthly']) AS mart_name,
        transaction_ym, count(*) AS lines, sum(price_amount) AS amount
    FROM extended_fact
    GROUP BY transaction_ym
)
SELECT
    mart_name, transaction_ym, coalesce(n, 0) AS mart_rows,
    coalesce(held.lines, 0) AS mart_transactions, coalesce(held.amount, 0) AS mart_amount,
    coalesce(due.lines, 0) AS fact_transactions, coalesce(due.amount, 0) AS fact_amount,
    CASE WHEN n IS NULL THEN 'missing' WHEN held.lines = due.lines AND held.amount = due.amount THEN 'balanced'
         ELSE 'stale' END AS status
FROM held FULL JOIN due USING (mart_name, transaction_ym)
