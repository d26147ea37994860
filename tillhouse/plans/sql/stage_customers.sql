-- stg_customers, but for its load time.
-- uses: cleaned_customers
SELECT * EXCLUDE (later, changed_at, age_text) FROM cleaned_customers WHERE NOT later
