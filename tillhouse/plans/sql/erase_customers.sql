-- uses: stage_customers, dim_customers, typed_purchases, fact_transactions
WITH layers AS (
    SELECT *, translate(customer_id, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM (
        SELECT 'stg_customers' AS table_name, customer_id FROM stage_customers
        UNION ALL BY NAME SELECT 'dim_customers' AS table_name, customer_id, club_member_status FROM dim_customers
        UNION ALL BY NAME SELECT if(is_staged, 'stg_transactions', 'rejected_transactions') AS table_name, customer_id
            FROM typed_purchases WHERE src_ord IS NOT NULL
        UNION ALL BY NAME SELECT 'fact_transactions' AS table_name, * FROM fact_transactions
    )
), marked AS (
    SELECT *, (folded IN (SELECT folded FROM layers WHERE club_member_status = 'RESIGNED')) IS true AS gone FROM layers
), moments AS (
    SELECT false AS done, * FROM marked
    UNION ALL
    SELECT true, * REPLACE (if(gone, 'ERASED', customer_id) AS customer_id) FROM marked
    WHERE NOT (gone AND table_name LIKE '%customers')
), cells AS (
    SELECT table_name, done, count(*) AS stored, count(DISTINCT customer_id) AS customers, sum(price_amount) AS amount
    FROM moments
    GROUP BY ALL
    UNION ALL
    SELECT 'agg_customer_monthly', done, count(DISTINCT [transaction_ym, customer_id]), count(DISTINCT customer_id),
        sum(price_amount)
    FROM moments
    WHERE table_name = 'fact_transactions'
    GROUP BY done
    UNION ALL
    SELECT mart, done, 1, count(DISTINCT customer_id), sum(price_amount)
    FROM (
        SELECT *, unnest(['agg_sales_monthly', 'agg_article_monthly']) AS mart,
            unnest([sales_channel_id::VARCHAR, article_id]) AS mart_key
        FROM moments
        WHERE table_name = 'fact_transactions'
    )
    GROUP BY mart, done, transaction_ym, mart_key
)
SELECT
    table_name,
    coalesce(sum(stored) FILTER (NOT done), 0)::BIGINT AS rows_before,
    coalesce(sum(stored) FILTER (done), 0)::BIGINT AS rows_after,
    coalesce(sum(customers) FILTER (NOT done), 0)::BIGINT AS customers_before,
    coalesce(sum(customers) FILTER (done), 0)::BIGINT AS customers_after,
    sum(amount) FILTER (done) AS total_amount
FROM (
    SELECT unnest(['stg_customers', 'dim_customers', 'stg_transactions', 'rejected_transactions', 'fact_transactions',
        'agg_sales_monthly', 'agg_article_monthly', 'agg_customer_monthly']) AS table_name
) LEFT JOIN cells USING (table_name)
GROUP BY table_name
