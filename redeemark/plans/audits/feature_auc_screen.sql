WITH cells AS (
    SELECT fold, label, feature, features[place] AS value
    FROM training_vectors JOIN input_names ON place <= len(features)
    UNION ALL
    SELECT fold, label, unnest(['day_gap_before', 'day_gap_after']), unnest([day_gap_before, day_gap_after])
    FROM training_vectors
),
ranked AS (
    SELECT *,
        rank() OVER (PARTITION BY fold, feature ORDER BY value NULLS FIRST)
            + (count(*) OVER (PARTITION BY fold, feature, value) - 1) / 2 AS mid_rank
    FROM cells
)
SELECT fold, feature, count(value) AS filled_rows,
    (avg(mid_rank) FILTER (label = 1) - (sum(label) + 1) / 2) / nullif(sum(1 - label), 0) AS auc
FROM ranked
GROUP BY ALL
