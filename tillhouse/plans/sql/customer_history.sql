-- uses: customer_records, dim_customers
WITH records AS (
    SELECT * FROM dim_customers
    UNION ALL BY NAME
    (SELECT * EXCLUDE (later, src_ord) FROM customer_records
     WHERE changed_at IS NOT NULL
     QUALIFY src_ord = max(src_ord) OVER (PARTITION BY customer_id, changed_at))
), changes AS (
    SELECT *, [fn, active, club_member_status, fashion_news_frequency, age::VARCHAR, postal_code] AS attributes
    FROM records
    QUALIFY attributes IS DISTINCT FROM lag(attributes) OVER (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST)
)
SELECT
    customer_id, (row_number() OVER in_time)::INT AS version_no,
    fn, active, club_member_status, fashion_news_frequency, age, postal_code,
    changed_at AS valid_from, lead(changed_at) OVER in_time AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW in_time AS (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST)
