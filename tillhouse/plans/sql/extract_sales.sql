-- The staged lines of the extract in fact form, with no month trimmed.
-- uses: all_sales
SELECT * FROM all_sales WHERE src_ord IS NOT NULL
