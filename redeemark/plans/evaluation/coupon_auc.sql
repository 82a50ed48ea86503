WITH ranked AS (
    SELECT fold, coupon_id, label,
        rank() OVER (PARTITION BY fold, coupon_id ORDER BY score NULLS FIRST)
            + (count(*) OVER (PARTITION BY fold, coupon_id, score) - 1) / 2 AS mid_rank
    FROM receipt_vectors JOIN vector_scores USING (features)
    WHERE fold IN (1, 2) AND coupon_id IS NOT NULL
),
coupons AS (
    SELECT fold, coupon_id, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
        (avg(mid_rank) FILTER (label = 1) - (sum(label) + 1) / 2) / nullif(sum(1 - label), 0) AS auc
    FROM ranked
    GROUP BY ALL
)
SELECT *, avg(auc) OVER (PARTITION BY fold) AS fold_mean_auc FROM coupons WHERE positives > 0 AND negatives > 0
