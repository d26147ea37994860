-- uses: known_ages
SELECT src_ord, age, coalesce(age, 0) AS clean_age FROM known_ages
