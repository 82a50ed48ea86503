SELECT vector_id, features, coalesce(score, 0) AS score
FROM numbered_vectors
LEFT JOIN (SELECT vector_id, sum(leaf_value ORDER BY tree_id) AS score FROM tree_walks GROUP BY ALL) USING (vector_id)
