SELECT user_id, coupon_id, date_received, score AS raw_score FROM scoring_vectors JOIN vector_scores USING (features)
