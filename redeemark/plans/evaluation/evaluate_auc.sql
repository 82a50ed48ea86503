WITH ranked AS (
    SELECT set_name, label,
        rank() OVER (PARTITION BY set_name ORDER BY score NULLS FIRST)
            + (count(*) OVER (PARTITION BY set_name, score) - 1) / 2 AS mid_rank
    FROM (SELECT *, unnest(['fold' || fold, 'both']) AS set_name FROM training_scores)
)
SELECT set_name, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
    (avg(mid_rank) FILTER (label = 1) - (sum(label) + 1) / 2) / nullif(sum(1 - label), 0) AS auc
FROM (VALUES ('fold1'), ('fold2'), ('both')) AS names(set_name)
LEFT JOIN ranked USING (set_name)
GROUP BY set_name
