WITH RECURSIVE held_out AS (SELECT * FROM training_scores WHERE fold = 2),
-- Only the trees that split on an input are walked again without it.
walk(vector_id, knocked, tree_id, node_id) AS (
    SELECT vector_id, feature, tree_id, 0
    FROM vector_cells JOIN (SELECT DISTINCT tree_id, feature FROM model_node_table) USING (feature)
    WHERE vector_id IN (SELECT vector_id FROM held_out)
    UNION
    SELECT walk.vector_id, knocked, walk.tree_id,
        CASE
            WHEN value IS NULL OR node.feature = knocked THEN missing_id WHEN value < threshold THEN yes_id ELSE no_id
        END
    FROM walk
    JOIN model_node_table AS node USING (tree_id, node_id)
    LEFT JOIN vector_cells AS cell ON cell.vector_id = walk.vector_id AND cell.feature = node.feature
    WHERE node.feature IS NOT NULL
),
new_leaves AS (
    SELECT vector_id, knocked, tree_id, max(node_id) FILTER (leaf_value IS NOT NULL) AS leaf, max(leaf_value) AS output
    FROM walk LEFT JOIN model_node_table USING (tree_id, node_id)
    GROUP BY ALL
),
shifts AS (
    SELECT vector_id, knocked AS feature, bool_or(leaf IS DISTINCT FROM node_id) AS changed,
        sum(coalesce(output, 0) - coalesce(leaf_value, 0)) AS shift
    FROM new_leaves LEFT JOIN (SELECT * FROM tree_walks WHERE leaf_value IS NOT NULL) USING (vector_id, tree_id)
    GROUP BY ALL
),
ranked AS (
    SELECT *,
        rank() OVER (PARTITION BY feature, is_full ORDER BY tried NULLS FIRST)
            + (count(*) OVER (PARTITION BY feature, is_full, tried) - 1) / 2 AS mid_rank
    FROM (
        SELECT feature, label, changed,
            unnest([true, false]) AS is_full, unnest([score, score + coalesce(shift, 0)]) AS tried
        FROM held_out JOIN vector_cells USING (vector_id) LEFT JOIN shifts USING (vector_id, feature)
    )
),
areas AS (
    SELECT feature, is_full, count(*) FILTER (changed) AS changed_rows,
        (avg(mid_rank) FILTER (label = 1) - (sum(label) + 1) / 2) / nullif(sum(1 - label), 0) AS auc
    FROM ranked
    GROUP BY ALL
)
SELECT feature, coalesce(max(changed_rows), 0) AS changed_rows,
    max(auc) FILTER (is_full) AS full_auc, max(auc) FILTER (NOT is_full) AS knockout_auc
FROM input_names LEFT JOIN areas USING (feature)
GROUP BY feature
