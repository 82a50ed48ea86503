SELECT DISTINCT user_id, coupon_id, date_received, date,
    CASE WHEN date IS NULL THEN 0 WHEN date - date_received <= 15 THEN 1 ELSE -1 END AS label
FROM typed_scoring_log LEFT JOIN latest_messages USING (user_id, coupon_id, date_received)
WHERE date_received IS NOT NULL
