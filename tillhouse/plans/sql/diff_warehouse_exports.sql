-- uses: fact_transactions, extended_fact, dim_articles, dim_customers, upsert_dim_articles, upsert_dim_customers
WITH facts AS (
    SELECT false AS is_new, * FROM fact_transactions UNION ALL SELECT true, * FROM extended_fact
), articles AS (
    SELECT false AS is_new, * FROM dim_articles
    UNION ALL SELECT true, * EXCLUDE (outcome, changed_columns) FROM upsert_dim_articles
), customers AS (
    SELECT false AS is_new, * FROM dim_customers UNION ALL SELECT true, * EXCLUDE (outcome) FROM upsert_dim_customers
), exported AS (
    SELECT is_new, 'dim_articles' AS table_name, NULL::VARCHAR AS transaction_ym, article_id AS row_key,
        row(*COLUMNS(* EXCLUDE (is_new)))::VARCHAR AS content, NULL::DECIMAL(38,2) AS amount
    FROM articles
    UNION ALL
    SELECT is_new, 'dim_customers', NULL, customer_id, row(*COLUMNS(* EXCLUDE (is_new)))::VARCHAR, NULL FROM customers
    UNION ALL
    SELECT is_new, 'fact_transactions', transaction_ym, line || row_number() OVER (PARTITION BY is_new, line), '',
        price_amount
    FROM (SELECT *, row(*COLUMNS(* EXCLUDE (is_new)))::VARCHAR AS line FROM facts)
    UNION ALL
    SELECT is_new, 'agg_sales_monthly', transaction_ym, sales_channel_id::VARCHAR,
        [count(*), count(DISTINCT customer_id), count(DISTINCT article_id)]::VARCHAR, sum(price_amount)
    FROM facts GROUP BY 1, 3, 4
    UNION ALL
    SELECT is_new, 'agg_article_monthly', transaction_ym, article_id,
        row(count(*), count(DISTINCT customer_id),
            first([prod_name, product_group_name, product_type_name, colour_group_name]))::VARCHAR, sum(price_amount)
    FROM facts LEFT JOIN articles USING (is_new, article_id) GROUP BY 1, 3, 4
    UNION ALL
    SELECT is_new, 'agg_customer_monthly', transaction_ym, customer_id,
        row(count(*), count(DISTINCT article_id),
            first([age::VARCHAR, club_member_status, fashion_news_frequency]))::VARCHAR, sum(price_amount)
    FROM facts LEFT JOIN customers USING (is_new, customer_id) GROUP BY 1, 3, 4
), matched AS (
    SELECT table_name, transaction_ym, sum(if(is_new, amount, -amount)) AS gain,
        CASE WHEN bool_and(is_new) THEN 'inserted' WHEN NOT bool_or(is_new) THEN 'deleted'
             WHEN min(content) != max(content) OR min(amount) != max(amount) THEN 'updated' END AS change
    FROM exported
    GROUP BY table_name, transaction_ym, row_key
)
SELECT
    table_name, transaction_ym,
    count(*) FILTER (change = 'inserted') AS inserted_rows, count(*) FILTER (change = 'deleted') AS deleted_rows,
    count(*) FILTER (change = 'updated') AS updated_rows, count(*) FILTER (change IS NULL) AS unchanged_rows,
    sum(gain) AS amount_change
FROM matched
GROUP BY ALL
