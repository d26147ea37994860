-- Every buying customer in every kept month from their first purchase on, with that month's channels and amount.
-- uses: fact_transactions, kept_months
SELECT
    buyers.customer_id, cohort_ym, kept_months.transaction_ym, count(price_amount) AS lines,
    coalesce(sum(price_amount), 0) AS amount, bool_or(sales_channel_id = 1) AS shop,
    bool_or(sales_channel_id = 2) AS online
FROM (SELECT customer_id, min(transaction_ym) AS cohort_ym FROM fact_transactions GROUP BY ALL) AS buyers
    JOIN kept_months ON kept_months.transaction_ym >= cohort_ym
    LEFT JOIN fact_transactions USING (customer_id, transaction_ym)
GROUP BY ALL
