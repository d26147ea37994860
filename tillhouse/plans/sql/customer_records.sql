-- All customer records and amendments that have an id, in dimension form.
-- uses: cleaned_customers
SELECT
    * EXCLUDE (age_text) REPLACE (
        try_cast(regexp_extract(fn, '^[+-]?[0-9]+$') AS INT)::VARCHAR AS fn,
        try_cast(regexp_extract(active, '^[+-]?[0-9]+$') AS INT)::VARCHAR AS active,
        nullif(age, 0) AS age
    ),
    coalesce(age, 0) AS clean_age
FROM cleaned_customers
WHERE customer_id IS NOT NULL
