-- A database's stg_customers, but for its load time.
-- uses: stage_customers
SELECT * EXCLUDE (src_ord) FROM stage_customers
