WITH staged AS (
    SELECT vector_id, (row_number() OVER so_far)::INT AS round_no,
        sum(coalesce(max(leaf_value), 0)) OVER so_far AS score
    FROM tree_walks
    GROUP BY vector_id, tree_id
    WINDOW so_far AS (PARTITION BY vector_id ORDER BY tree_id)
),
ranked AS (
    SELECT fold, round_no, label,
        rank() OVER (PARTITION BY fold, round_no ORDER BY staged.score NULLS FIRST)
            + (count(*) OVER (PARTITION BY fold, round_no, staged.score) - 1) / 2 AS mid_rank
    FROM training_scores JOIN staged USING (vector_id)
),
curve AS (
    SELECT fold, round_no,
        (avg(mid_rank) FILTER (label = 1) - (sum(label) + 1) / 2) / nullif(sum(1 - label), 0) AS auc
    FROM ranked
    GROUP BY ALL
)
SELECT *, max(auc) OVER (PARTITION BY fold ORDER BY round_no) AS best_auc FROM curve
