-- uses: basket_pairs
SELECT *, pair_baskets / baskets_a AS confidence_a, pair_baskets / baskets_b AS confidence_b,
    pair_baskets * (SELECT count(DISTINCT (customer_id, transaction_date))
        FROM fact_transactions) / (baskets_a * baskets_b) AS lift
FROM basket_pairs
WHERE pair_baskets >= 3
