-- The text columns of the three sources, numbered from 1 in their own order.
SELECT source, unnest(column_names) AS column_name, generate_subscripts(column_names, 1)::INT AS column_no
FROM (
    SELECT 'articles' AS source, list(column_name)[2:] AS column_names FROM (DESCRIBE raw_articles)
    UNION ALL SELECT 'customers', list(column_name)[2:] FROM (DESCRIBE raw_customers)
    UNION ALL SELECT 'transactions', list(column_name)[2:] FROM (DESCRIBE raw_transactions)
)
