WITH RECURSIVE arrivals AS (
    SELECT *, row_number() OVER (ORDER BY c) AS row_id FROM coupon_features AS c WHERE fold = 3
),
known AS (
    SELECT row_id, discount_rate, distance, day_of_month, days_distance, discount_man, discount_jian, is_man_jian,
        m.* EXCLUDE (fold, merchant_id),
        u.* EXCLUDE (fold, user_id),
        p.* EXCLUDE (fold, user_id, merchant_id) REPLACE (
            coalesce(user_merchant_buy_total, 0) AS user_merchant_buy_total,
            coalesce(user_merchant_received, 0) AS user_merchant_received,
            coalesce(user_merchant_any, 0) AS user_merchant_any
        ),
        (c.day_of_week IN (6, 7))::INT AS is_weekend,
        (c.day_of_week = 1)::INT AS weekday1,
        (c.day_of_week = 2)::INT AS weekday2,
        (c.day_of_week = 3)::INT AS weekday3,
        (c.day_of_week = 4)::INT AS weekday4,
        (c.day_of_week = 5)::INT AS weekday5,
        (c.day_of_week = 6)::INT AS weekday6,
        (c.day_of_week = 7)::INT AS weekday7
    FROM arrivals AS c
    LEFT JOIN merchant_features AS m ON m.fold = c.fold AND m.merchant_id = c.merchant_id
    LEFT JOIN user_features AS u ON u.fold = c.fold AND u.user_id = c.user_id
    LEFT JOIN pair_features AS p ON p.fold = c.fold AND p.user_id = c.user_id AND p.merchant_id = c.merchant_id
),
cells AS (UNPIVOT known ON COLUMNS(* EXCLUDE (row_id)) INTO NAME feature VALUE value),
walk(row_id, tree_id, node_id) AS (
    SELECT row_id, unnest((SELECT list(tree_id) FROM model_trees)), 0 FROM arrivals
    UNION
    SELECT walk.row_id, walk.tree_id,
        CASE WHEN value IS NULL THEN missing_id WHEN value < threshold THEN yes_id ELSE no_id END
    FROM walk
    JOIN model_node_table AS node USING (tree_id, node_id)
    LEFT JOIN cells ON cells.row_id = walk.row_id AND cells.feature = node.feature
    WHERE node.feature IS NOT NULL
),
sums AS (SELECT row_id, sum(leaf_value) AS score FROM walk JOIN model_node_table USING (tree_id, node_id) GROUP BY ALL)
SELECT user_id, merchant_id, coupon_id, date_received, coalesce(score, 0) AS raw_score
FROM arrivals LEFT JOIN sums USING (row_id)
