-- uses: export_wide_fact
SELECT
    transaction_ym, customer_id, age, club_member_status, fashion_news_frequency,
    count(*) AS transaction_count, count(DISTINCT article_id) AS article_count, sum(price_amount) AS total_sales_amount,
    (((sum(price_amount) * 1000000)::HUGEINT // count(*)) * 0.000001)::DECIMAL(38,6) AS avg_price_amount
FROM export_wide_fact
GROUP BY ALL
