-- uses: basket_pairs
WITH RECURSIVE links AS (
    SELECT unnest([article_a, article_b]) AS a, unnest([article_b, article_a]) AS b
    FROM basket_pairs
    WHERE pair_baskets >= 3 AND pair_baskets * 20 >= greatest(baskets_a, baskets_b)
), reached AS (
    SELECT article_id, article_id AS partner FROM fact_transactions
    UNION SELECT article_id, b FROM reached JOIN links ON a = partner
)
SELECT article_id, min(partner) AS group_id, count(*) AS group_size,
    (SELECT count(*) FROM links WHERE a = article_id) AS link_count
FROM reached
GROUP BY article_id
