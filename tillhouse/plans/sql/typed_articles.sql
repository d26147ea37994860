-- The cleaned catalogue records with their codes as integers.
-- uses: cleaned_articles
SELECT * REPLACE (
    try_cast(regexp_extract(product_type_no, '^[+-]?[0-9]+$') AS INT) AS product_type_no,
    try_cast(regexp_extract(graphical_appearance_no, '^[+-]?[0-9]+$') AS INT) AS graphical_appearance_no,
    try_cast(regexp_extract(colour_group_code, '^[+-]?[0-9]+$') AS INT) AS colour_group_code,
    try_cast(regexp_extract(perceived_colour_value_id, '^[+-]?[0-9]+$') AS INT) AS perceived_colour_value_id,
    try_cast(regexp_extract(perceived_colour_master_id, '^[+-]?[0-9]+$') AS INT) AS perceived_colour_master_id,
    try_cast(regexp_extract(department_no, '^[+-]?[0-9]+$') AS INT) AS department_no,
    try_cast(regexp_extract(index_group_no, '^[+-]?[0-9]+$') AS INT) AS index_group_no,
    try_cast(regexp_extract(section_no, '^[+-]?[0-9]+$') AS INT) AS section_no,
    try_cast(regexp_extract(garment_group_no, '^[+-]?[0-9]+$') AS INT) AS garment_group_no
)
FROM cleaned_articles
