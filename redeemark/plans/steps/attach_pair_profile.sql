SELECT c.fold, c.user_id, c.coupon_id, c.date_received, c.merchant_id,
    t.* EXCLUDE (fold, user_id, merchant_id)
FROM candidate_rows AS c
LEFT JOIN pair_features AS t ON t.fold = c.fold
    AND t.user_id = c.user_id
    AND t.merchant_id = c.merchant_id
