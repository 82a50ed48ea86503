WITH scored AS (
    SELECT vector_id, count(*) AS copies FROM scoring_vectors JOIN numbered_vectors USING (features) GROUP BY ALL
),
visits AS (
    SELECT *, coalesce(max(leaf_value) OVER (PARTITION BY vector_id, tree_id), 0) AS output
    FROM tree_walks JOIN scored USING (vector_id)
),
means AS (SELECT tree_id, node_id, sum(output * copies) / sum(copies) AS mean FROM visits GROUP BY ALL),
credits AS (
    SELECT vector_id, feature, there.mean - here.mean AS credit
    FROM visits AS v
    JOIN means AS there ON there.tree_id = v.tree_id AND there.node_id = v.node_id
    JOIN means AS here ON here.tree_id = v.tree_id AND here.node_id = v.came_from
    JOIN model_node_table AS split ON split.tree_id = v.tree_id AND split.node_id = v.came_from
),
totals AS (
    SELECT vector_id, copies, feature, coalesce(sum(credit), 0) AS contribution
    FROM scored JOIN vector_cells USING (vector_id) LEFT JOIN credits USING (vector_id, feature)
    GROUP BY ALL
)
SELECT feature,
    round(sum(abs(contribution) * copies) / sum(copies), 9) AS mean_abs_contribution,
    round(min(contribution), 9) AS min_contribution,
    round(max(contribution), 9) AS max_contribution
FROM totals
GROUP BY feature
