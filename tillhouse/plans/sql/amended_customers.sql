-- The customer dimension after all amendments, with the time and source order of each winning one.
-- uses: customer_records, dim_customers
SELECT * FROM (
    SELECT * FROM dim_customers
    UNION ALL BY NAME
    SELECT * EXCLUDE (later, src_ord), src_ord AS update_ord FROM customer_records WHERE later
)
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC NULLS LAST, update_ord DESC NULLS LAST) = 1
