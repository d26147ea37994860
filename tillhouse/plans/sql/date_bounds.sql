-- uses: staged_lines
SELECT min(t_dat) AS min_date, max(t_dat) AS max_date FROM staged_lines
