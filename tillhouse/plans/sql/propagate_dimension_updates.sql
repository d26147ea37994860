-- uses: agg_article_monthly, agg_customer_monthly, upsert_dim_articles, amended_customers
SELECT *, new_value AS rebuilt_value
FROM (
    SELECT 'agg_article_monthly' AS mart_name, transaction_ym, article_id AS key_value,
        unnest(['prod_name', 'product_group_name', 'product_type_name', 'colour_group_name']) AS column_name,
        unnest([mart.prod_name, mart.product_group_name, mart.product_type_name, mart.colour_group_name]) AS old_value,
        unnest([dim.prod_name, dim.product_group_name, dim.product_type_name, dim.colour_group_name]) AS new_value
    FROM agg_article_monthly AS mart JOIN upsert_dim_articles AS dim USING (article_id)
    UNION ALL
    SELECT 'agg_customer_monthly', transaction_ym, customer_id,
        unnest(['age', 'club_member_status', 'fashion_news_frequency']),
        unnest([mart.age::VARCHAR, mart.club_member_status, mart.fashion_news_frequency]),
        unnest([dim.age::VARCHAR, dim.club_member_status, dim.fashion_news_frequency])
    FROM agg_customer_monthly AS mart JOIN amended_customers AS dim USING (customer_id)
)
WHERE old_value IS DISTINCT FROM new_value
