-- uses: export_wide_fact, dim_customers
WITH totals AS (
    SELECT customer_id, bool_or(dim_customers.customer_id IS NOT NULL) AS in_dimension,
        min(transaction_date) AS first_date, max(transaction_date) AS last_date, count(article_id) AS transaction_count,
        count(DISTINCT transaction_date) AS basket_count, count(DISTINCT article_id) AS article_count,
        count(DISTINCT article_id) FILTER (dates > 1) AS rebought_articles,
        coalesce(sum(price_amount), 0) AS total_sales_amount
    FROM (
        SELECT *, count(DISTINCT transaction_date) OVER (PARTITION BY customer_id, article_id) AS dates
            FROM fact_transactions
    ) FULL JOIN dim_customers USING (customer_id)
    GROUP BY ALL
), gaps AS (
    SELECT customer_id, list(gap ORDER BY gap)[(count(*) + 1) // 2]::INT AS median_gap_days
    FROM (
        SELECT customer_id, transaction_date - lag(transaction_date) OVER (PARTITION BY customer_id
            ORDER BY transaction_date) AS gap
        FROM fact_transactions
    )
    WHERE gap > 0
    GROUP BY ALL
), favourites AS (
    SELECT customer_id, first(product_group_name ORDER BY lines DESC, product_group_name) AS favourite_group
    FROM (SELECT customer_id, product_group_name, count(*) AS lines FROM export_wide_fact GROUP BY ALL)
    WHERE product_group_name IS NOT NULL
    GROUP BY ALL
)
SELECT * FROM totals LEFT JOIN gaps USING (customer_id) LEFT JOIN favourites USING (customer_id)
