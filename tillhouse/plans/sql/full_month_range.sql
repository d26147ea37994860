-- uses: date_bounds
SELECT last_day(min_date) + 1 AS keep_start_date, date_trunc('month', max_date)::DATE - 1 AS keep_end_date
FROM date_bounds
