WITH sorted AS (
    SELECT feature, coalesce(list(value ORDER BY value) FILTER (fold < 3 AND value IS NOT NULL), []) AS known,
        count(*) FILTER (fold < 3) AS training_rows, count(*) FILTER (fold = 3) AS scoring_rows
    FROM input_cells
    GROUP BY feature
),
limits AS (
    SELECT * EXCLUDE (known), [known[(k * len(known) + 9) // 10] FOR k IN range(1, 10)] AS edges,
        known[1] AS lowest, known[-1] AS highest
    FROM sorted
    WHERE training_rows > 0 AND scoring_rows > 0
),
bins AS (
    SELECT feature, lowest, if(value IS NULL, -1, len([edge FOR edge IN edges IF edge < value])) AS bin,
        greatest(count(*) FILTER (fold < 3) / max(training_rows), 0.0001) AS p,
        greatest(count(*) FILTER (fold = 3) / max(scoring_rows), 0.0001) AS q,
        count(*) FILTER (fold = 3 AND value NOT BETWEEN lowest AND highest) / max(scoring_rows) AS outside
    FROM input_cells JOIN limits USING (feature)
    GROUP BY 1, 2, 3
)
SELECT feature, sum((q - p) * ln(q / p)) AS psi, sum(outside) FILTER (lowest IS NOT NULL) AS outside_share
FROM bins
GROUP BY feature
