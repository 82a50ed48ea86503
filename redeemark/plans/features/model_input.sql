SELECT DISTINCT * REPLACE (greatest(label, 0) AS label) FROM training_set
