-- uses: dim_articles
WITH namings AS (
    SELECT code_column, code_value, name_value, count(*) AS article_count
    FROM dim_articles UNPIVOT ((code_value, name_value) FOR code_column IN (
        (product_type_no, product_type_name) AS product_type_no,
        (graphical_appearance_no, graphical_appearance_name) AS graphical_appearance_no,
        (colour_group_code, colour_group_name) AS colour_group_code,
        (perceived_colour_value_id, perceived_colour_value_name) AS perceived_colour_value_id,
        (perceived_colour_master_id, perceived_colour_master_name) AS perceived_colour_master_id,
        (department_no, department_name) AS department_no,
        (index_group_no, index_group_name) AS index_group_no,
        (section_no, section_name) AS section_no,
        (garment_group_no, garment_group_name) AS garment_group_no))
    WHERE code_value IS NOT NULL AND name_value IS NOT NULL
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY code_column, code_value ORDER BY article_count DESC, name_value) = 1
    AS is_main
FROM namings
QUALIFY count(*) OVER (PARTITION BY code_column, code_value) > 1
