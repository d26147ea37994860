-- uses: export_wide_fact
SELECT * EXCLUDE (prod_name, product_group_name, product_type_name, colour_group_name) FROM export_wide_fact
