-- uses: staged_lines
SELECT * EXCLUDE (src_ord) FROM staged_lines
