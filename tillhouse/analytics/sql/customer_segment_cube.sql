-- uses: export_wide_fact
SELECT
    transaction_year, grouping(age_band, club_member_status, sales_channel_id)::INT AS total_mask,
    age_band, club_member_status, sales_channel_id,
    count(*) AS transaction_count, count(DISTINCT customer_id) AS customer_count,
    sum(price_amount) AS total_sales_amount
FROM (SELECT *, CASE WHEN age BETWEEN 1 AND 120 THEN age // 10 * 10 END AS age_band FROM export_wide_fact)
GROUP BY transaction_year, CUBE (age_band, club_member_status, sales_channel_id)
