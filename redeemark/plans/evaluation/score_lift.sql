WITH banded AS (
    SELECT fold, label,
        1 + 10 * (rank() OVER (PARTITION BY fold ORDER BY score DESC) - 1) // count(*) OVER (PARTITION BY fold) AS band,
        avg(label) OVER (PARTITION BY fold) AS fold_rate
    FROM training_scores
)
SELECT fold, band::INT AS band, count(*) AS row_count, sum(label)::BIGINT AS positives,
    avg(label) AS redemption_rate,
    avg(label) / nullif(max(fold_rate), 0) AS lift,
    sum(sum(label)) OVER (PARTITION BY fold ORDER BY band) / nullif(sum(sum(label)) OVER (PARTITION BY fold), 0)
        AS captured_share
FROM banded
GROUP BY fold, band
