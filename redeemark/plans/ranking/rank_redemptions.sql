SELECT user_id, coupon_id, date_received,
    coalesce((score - min(score) OVER ()) / nullif(max(score) OVER () - min(score) OVER (), 0), 0) AS label
FROM scoring_vectors
JOIN vector_scores USING (features)
