-- The candidate that each user is granted when candidates are served by falling score from each offer's stock.
-- Every round drops the candidates that lie behind a full stock of first choices, until there are none.
WITH RECURSIVE stocks AS (
    SELECT merchant_id, discount_rate, count(*) AS stock FROM typed_scoring_log GROUP BY ALL
),
claims AS MATERIALIZED (
    SELECT user_id, merchant_id, discount_rate, coupon_id, stock, score AS raw_score,
        row_number() OVER (ORDER BY score DESC, user_id, merchant_id, discount_rate) AS turn,
        row_number() OVER (PARTITION BY user_id ORDER BY score DESC, merchant_id, discount_rate)::INT AS choice_no
    FROM candidate_rows
    JOIN stocks USING (merchant_id, discount_rate)
    JOIN receipt_vectors USING (user_id, coupon_id)
    JOIN vector_scores USING (features)
),
rounds AS (
    SELECT 0 AS round_no, turn, user_id, coupon_id, stock FROM claims
    UNION ALL
    SELECT round_no + 1, turn, user_id, coupon_id, stock
    FROM (
        SELECT *, sum(is_first) OVER (PARTITION BY coupon_id ORDER BY turn) - is_first >= stock AS refused
        FROM (SELECT *, (turn = min(turn) OVER (PARTITION BY user_id))::INT AS is_first FROM rounds)
    )
    QUALIFY NOT refused AND bool_or(refused) OVER ()
),
grants AS (
    SELECT min(turn) AS turn FROM rounds WHERE round_no = (SELECT max(round_no) FROM rounds) GROUP BY user_id
)
SELECT user_id, merchant_id, discount_rate, raw_score, choice_no
FROM (SELECT DISTINCT user_id FROM claims)
LEFT JOIN (SELECT * FROM claims JOIN grants USING (turn)) USING (user_id)
