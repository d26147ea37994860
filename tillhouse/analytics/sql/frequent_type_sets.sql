-- uses: export_wide_fact
WITH RECURSIVE contents AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY customer_id, transaction_date) AS basket, product_type_name AS kind
    FROM export_wide_fact
), subsets AS (
    SELECT basket, [kind] AS kinds FROM contents WHERE kind IS NOT NULL
    UNION ALL
    SELECT basket, list_append(kinds, kind) FROM subsets JOIN contents USING (basket) WHERE len(kinds) < 4
        AND kind > kinds[-1]
)
SELECT
    kinds[1] AS type_1, kinds[2] AS type_2, kinds[3] AS type_3, kinds[4] AS type_4, len(kinds)::INT AS set_size,
    count(*) AS basket_count, count(*) / (SELECT max(basket) FROM contents) AS support
FROM subsets
GROUP BY kinds
HAVING count(*) >= 5 AND count(*) * 1000 >= (SELECT max(basket) FROM contents)
