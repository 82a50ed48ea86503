WITH visitors AS (
    SELECT merchant_id, user_id, min(date) AS first_click
    FROM typed_online_log
    WHERE action = 0 AND date IS NOT NULL
    GROUP BY ALL
)
SELECT v.merchant_id, count(DISTINCT v.user_id) AS clicked_users, count(DISTINCT c.user_id) AS coupon_users,
    count(DISTINCT c.user_id) FILTER (action = 1 AND date - date_received <= 15) AS redeeming_users,
    redeeming_users / clicked_users AS conversion
FROM visitors AS v
LEFT JOIN typed_online_log AS c
    ON c.merchant_id = v.merchant_id AND c.user_id = v.user_id
    AND coupon_id IS NOT NULL AND date_received >= first_click
GROUP BY v.merchant_id
