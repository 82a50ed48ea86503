SELECT fold, user_id, label, features FROM training_vectors
UNION ALL
SELECT fold, user_id, NULL, features FROM scoring_vectors
