-- uses: amended_customers, dim_customers
WITH alike AS (SELECT * EXCLUDE (changed_at, update_ord) FROM amended_customers INTERSECT SELECT * FROM dim_customers)
SELECT * EXCLUDE (changed_at, update_ord),
    CASE WHEN update_ord IS NULL THEN 'untouched'
         WHEN customer_id NOT IN (SELECT customer_id FROM dim_customers) THEN 'inserted'
         WHEN customer_id IN (SELECT customer_id FROM alike) THEN 'unchanged'
         ELSE 'updated' END AS outcome
FROM amended_customers
