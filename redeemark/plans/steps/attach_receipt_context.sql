SELECT c.fold, c.user_id, c.coupon_id, c.date_received, c.merchant_id,
    t.* EXCLUDE (fold, user_id, coupon_id, date_received)
FROM candidate_rows AS c
LEFT JOIN receipt_context_features AS t ON t.fold = c.fold
    AND t.user_id = c.user_id
    AND t.coupon_id IS NOT DISTINCT FROM c.coupon_id
    AND t.date_received = c.date_received
