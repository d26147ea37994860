-- The staged lines of the extract.
-- uses: all_staged_lines
SELECT * EXCLUDE (line_id) FROM all_staged_lines WHERE src_ord IS NOT NULL
