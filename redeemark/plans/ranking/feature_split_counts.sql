SELECT feature, count(*) AS score, (row_number() OVER (ORDER BY count(*) DESC, feature))::INT AS rank_no
FROM model_node_table
WHERE feature IS NOT NULL
GROUP BY feature
