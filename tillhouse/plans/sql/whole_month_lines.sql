-- uses: staged_lines, full_month_range
SELECT staged_lines.* FROM staged_lines JOIN full_month_range ON t_dat BETWEEN keep_start_date AND keep_end_date
