-- uses: stage_customers
SELECT * FROM stage_customers WHERE customer_id IS NOT NULL QUALIFY src_ord = min(src_ord) OVER
    (PARTITION BY customer_id)
