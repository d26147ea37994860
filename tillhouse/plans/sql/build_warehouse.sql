-- uses: stage_articles, stage_customers, staged_lines, agg_sales_monthly, agg_article_monthly, agg_customer_monthly
SELECT 'stg_articles' AS table_name, count(*) AS row_count, NULL::DECIMAL(38,2) AS total_amount FROM stage_articles
UNION ALL SELECT 'stg_customers', count(*), NULL FROM stage_customers
UNION ALL SELECT 'stg_transactions', count(*), NULL FROM staged_lines
UNION ALL SELECT 'dim_articles', count(*), NULL FROM dim_articles
UNION ALL SELECT 'dim_customers', count(*), NULL FROM dim_customers
UNION ALL SELECT 'fact_transactions', count(*), sum(price_amount) FROM fact_transactions
UNION ALL SELECT 'agg_sales_monthly', count(*), sum(total_sales_amount) FROM agg_sales_monthly
UNION ALL SELECT 'agg_article_monthly', count(*), sum(total_sales_amount) FROM agg_article_monthly
UNION ALL SELECT 'agg_customer_monthly', count(*), sum(total_sales_amount) FROM agg_customer_monthly
