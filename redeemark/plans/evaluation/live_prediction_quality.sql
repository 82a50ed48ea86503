WITH outcomes AS (
    SELECT date_received, label AS score, coalesce(date - date_received <= 15, false)::INT AS label
    FROM rank_redemptions LEFT JOIN latest_messages USING (user_id, coupon_id, date_received)
),
ranked AS (
    SELECT *,
        rank() OVER (PARTITION BY date_received ORDER BY score NULLS FIRST)
            + (count(*) OVER (PARTITION BY date_received, score) - 1) / 2 AS mid_rank
    FROM outcomes
)
SELECT date_received, count(*) AS predictions, sum(label)::BIGINT AS positives, avg(score) AS mean_label,
    (avg(mid_rank) FILTER (label = 1) - (sum(label) + 1) / 2) / nullif(sum(1 - label), 0) AS auc
FROM ranked
GROUP BY date_received
