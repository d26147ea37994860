-- uses: stage_customers
SELECT src_ord, age AS staged_age, nullif(age, 0) AS age FROM stage_customers
