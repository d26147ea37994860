-- uses: basket_pairs
WITH RECURSIVE links AS (
    SELECT unnest([article_a, article_b]) AS article_id, unnest([article_b, article_a]) AS neighbour,
        pair_baskets AS weight
    FROM basket_pairs
    WHERE pair_baskets >= 2
), nodes AS (
    SELECT article_id, count(*) AS neighbour_count, sum(weight)::BIGINT AS link_weight, count(*) OVER () AS node_count
    FROM links
    GROUP BY article_id
), scores AS (
    SELECT 0 AS iteration, article_id, 1 / node_count AS score FROM nodes
    UNION ALL
    SELECT iteration + 1, neighbour, 0.15::DOUBLE / node_count + 0.85 * sum(score * weight / link_weight)
    FROM scores JOIN links USING (article_id) JOIN nodes USING (article_id)
    WHERE iteration < 20
    GROUP BY iteration, neighbour, node_count
)
SELECT article_id, neighbour_count, link_weight, score FROM nodes JOIN scores USING (article_id) WHERE iteration = 20
