-- uses: customer_records
SELECT * EXCLUDE (later, src_ord, changed_at) FROM customer_records
WHERE NOT later
QUALIFY src_ord = min(src_ord) OVER (PARTITION BY customer_id)
