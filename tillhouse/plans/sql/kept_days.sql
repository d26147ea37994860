-- Every day of the kept range.
-- uses: full_month_range
SELECT unnest(generate_series(keep_start_date, keep_end_date, INTERVAL 1 DAY))::DATE AS transaction_date
FROM full_month_range
