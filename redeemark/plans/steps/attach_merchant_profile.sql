SELECT c.fold, c.user_id, c.coupon_id, c.date_received, c.merchant_id,
    t.* EXCLUDE (fold, merchant_id)
FROM candidate_rows AS c
LEFT JOIN merchant_features AS t ON t.fold = c.fold
    AND t.merchant_id = c.merchant_id
