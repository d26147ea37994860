-- uses: extract_sales
SELECT
    transaction_ym, count(*) AS line_count, count(*) FILTER (high_date > transaction_date) AS late_count,
    count(*) FILTER (high_date - transaction_date > 7) AS over_week_count,
    count(*) FILTER (left(high_date::VARCHAR, 7) > transaction_ym) AS after_close_count,
    max(high_date - transaction_date)::INT AS max_days_late
FROM (SELECT *, max(transaction_date) OVER (ORDER BY src_ord) AS high_date FROM extract_sales)
GROUP BY ALL
