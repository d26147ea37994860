-- Every month of the kept range, numbered in order.
-- uses: kept_days
SELECT left(transaction_date::VARCHAR, 7) AS transaction_ym, row_number() OVER (ORDER BY transaction_date) AS month_no
FROM kept_days
WHERE day(transaction_date) = 1
