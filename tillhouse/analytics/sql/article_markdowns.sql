-- uses: fact_transactions
WITH prices AS (
    SELECT article_id, date_trunc('week', transaction_date)::DATE AS week_start, price_amount, count(*) AS lines
    FROM fact_transactions
    WHERE price_amount > 0
    GROUP BY ALL
), weekly AS (
    SELECT article_id, week_start, sum(lines)::BIGINT AS transaction_count,
        first(price_amount ORDER BY lines DESC, price_amount DESC) AS usual_amount
    FROM prices
    GROUP BY ALL
)
SELECT *, max(usual_amount) OVER so_far AS full_amount, (full_amount - usual_amount)::DOUBLE / full_amount AS markdown,
    ((week_start - min(week_start) OVER so_far) // 7)::INT AS weeks_on_sale
FROM weekly
WINDOW so_far AS (PARTITION BY article_id ORDER BY week_start)
