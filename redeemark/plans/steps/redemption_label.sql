SELECT fold, user_id, coupon_id, date_received,
    CASE WHEN date IS NULL THEN 0 WHEN date - date_received <= 15 THEN 1 ELSE -1 END AS label
FROM candidate_rows
WHERE fold IN (1, 2)
