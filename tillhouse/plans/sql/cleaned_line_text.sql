-- uses: cleaned_purchases
SELECT * EXCLUDE (line_id, file_name, closed_at) FROM cleaned_purchases WHERE src_ord IS NOT NULL
