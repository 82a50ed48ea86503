-- The nodes that each list of inputs passes in each tree. A walk that would return to a node ends at node -1.
WITH RECURSIVE walk(vector_id, tree_id, passed, node_id) AS (
    SELECT vector_id, unnest((SELECT list(tree_id) FROM model_trees)), []::INT[], 0 FROM numbered_vectors
    UNION ALL
    SELECT vector_id, tree_id, passed, if(list_contains(passed, next_id), -1, next_id)
    FROM (
        SELECT walk.vector_id, walk.tree_id, list_append(passed, walk.node_id) AS passed,
            CASE WHEN value IS NULL THEN missing_id WHEN value < threshold THEN yes_id ELSE no_id END AS next_id
        FROM walk
        JOIN model_node_table AS node USING (tree_id, node_id)
        LEFT JOIN vector_cells AS cell ON cell.vector_id = walk.vector_id AND cell.feature = node.feature
        WHERE node.feature IS NOT NULL
    )
)
SELECT vector_id, tree_id, passed[-1] AS came_from, node_id, leaf_value
FROM walk LEFT JOIN model_node_table USING (tree_id, node_id)
