-- The cleaned text of the customer records and of their later amendments, with the age also as a number.
-- uses: text_rules
SELECT
    later, src_ord, changed_at,
    texts[1] AS customer_id, texts[2] AS fn, texts[3] AS active, texts[4] AS club_member_status,
    texts[5] AS fashion_news_frequency,
    CASE WHEN regexp_full_match(texts[6], number_pattern)
         THEN try_cast(trunc(try_cast(texts[6] AS DECIMAL(38,28))) AS INT) END AS age,
    texts[7] AS postal_code, texts[6] AS age_text
FROM (
    SELECT later, src_ord, changed_at, number_pattern,
        [CASE WHEN v NOT IN markers AND trim(v, spaces) NOT IN padded_markers THEN trim(v, spaces) END
         FOR v IN [customer_id, fn, active, club_member_status, fashion_news_frequency, age, postal_code]] AS texts
    FROM (
        SELECT false AS later, * FROM raw_customers UNION ALL BY NAME SELECT true AS later, * FROM customer_updates
    ), text_rules
)
