WITH pairs AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, a.place AS place_a, b.place AS place_b
    FROM input_names AS a JOIN input_names AS b ON a.feature < b.feature
),
measured AS (
    SELECT feature_a, feature_b, count(*) AS pair_rows,
        CASE WHEN min(a) < max(a) AND min(b) < max(b) THEN round(corr(a, b), 6) END AS correlation
    FROM (
        SELECT feature_a, feature_b, features[place_a] AS a, features[place_b] AS b
        FROM training_vectors JOIN pairs ON place_a <= len(features)
    )
    WHERE a IS NOT NULL AND b IS NOT NULL
    GROUP BY ALL
)
SELECT feature_a, feature_b, coalesce(pair_rows, 0) AS pair_rows, correlation
FROM pairs LEFT JOIN measured USING (feature_a, feature_b)
