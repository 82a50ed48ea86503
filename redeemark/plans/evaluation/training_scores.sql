-- The stored model's score of every training row. The statements beside this one get the AUC from mean ranks.
SELECT fold, label, vector_id, score FROM training_vectors JOIN vector_scores USING (features)
