-- uses: agg_article_monthly, kept_months
WITH ranked AS (
    SELECT *, (row_number() OVER (
        PARTITION BY transaction_ym, product_group_name ORDER BY total_sales_amount DESC, transaction_count DESC,
        article_id
    ))::INT AS sales_rank
    FROM agg_article_monthly JOIN kept_months USING (transaction_ym)
)
SELECT transaction_ym, product_group_name, sales_rank, article_id, prod_name, transaction_count, total_sales_amount,
    (SELECT sales_rank FROM ranked AS earlier WHERE article_id = ranked.article_id AND month_no = ranked.month_no - 1)
        AS previous_rank
FROM ranked
WHERE sales_rank <= 10
