-- The distinct candidates of every fold with their coupon, day, features and label.
SELECT c.fold, c.user_id, c.coupon_id, c.discount_rate, c.distance, c.date_received, c.day_of_month, c.days_distance,
    c.discount_man, c.discount_jian, c.is_man_jian,
    m.* EXCLUDE (fold, merchant_id),
    u.* EXCLUDE (fold, user_id),
    p.* EXCLUDE (fold, user_id, merchant_id) REPLACE (
        coalesce(user_merchant_buy_total, 0) AS user_merchant_buy_total,
        coalesce(user_merchant_received, 0) AS user_merchant_received,
        coalesce(user_merchant_any, 0) AS user_merchant_any
    ),
    x.* EXCLUDE (fold, user_id, coupon_id, date_received),
    (c.day_of_week IN (6, 7))::INT AS is_weekend,
    (c.day_of_week = 1)::INT AS weekday1,
    (c.day_of_week = 2)::INT AS weekday2,
    (c.day_of_week = 3)::INT AS weekday3,
    (c.day_of_week = 4)::INT AS weekday4,
    (c.day_of_week = 5)::INT AS weekday5,
    (c.day_of_week = 6)::INT AS weekday6,
    (c.day_of_week = 7)::INT AS weekday7,
    CASE WHEN c.date IS NULL THEN 0 WHEN c.date - c.date_received <= 15 THEN 1 ELSE -1 END AS label
FROM (SELECT DISTINCT * FROM coupon_features) AS c
LEFT JOIN merchant_features AS m ON m.fold = c.fold AND m.merchant_id = c.merchant_id
LEFT JOIN user_features AS u ON u.fold = c.fold AND u.user_id = c.user_id
LEFT JOIN pair_features AS p ON p.fold = c.fold AND p.user_id = c.user_id AND p.merchant_id = c.merchant_id
LEFT JOIN receipt_context_features AS x ON x.fold = c.fold AND x.user_id = c.user_id
    AND x.coupon_id IS NOT DISTINCT FROM c.coupon_id AND x.date_received = c.date_received
