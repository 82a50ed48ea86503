-- Each user's candidate of the highest score, where user and coupon identify a candidate.
SELECT user_id, merchant_id, discount_rate, score AS raw_score, count(*) OVER (PARTITION BY user_id) AS offers
FROM candidate_rows
JOIN receipt_vectors USING (user_id, coupon_id)
JOIN vector_scores USING (features)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY score DESC, merchant_id, discount_rate) = 1
