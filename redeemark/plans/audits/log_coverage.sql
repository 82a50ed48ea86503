WITH logs AS (
    SELECT 'offline_log' AS table_name, user_id, merchant_id, coupon_id::VARCHAR AS coupon_id, date_received
    FROM typed_offline_log
    UNION ALL
    SELECT 'scoring_log', user_id, merchant_id, coupon_id::VARCHAR, date_received FROM typed_scoring_log
    UNION ALL
    SELECT 'online_log', user_id, merchant_id, coupon_id, date_received FROM typed_online_log
)
SELECT table_name, count(user_id) AS row_count, count(coupon_id) AS coupon_rows,
    count(DISTINCT user_id) AS users, count(DISTINCT merchant_id) AS merchants, count(DISTINCT coupon_id) AS coupons,
    min(date_received) AS first_received, max(date_received) AS last_received,
    count(DISTINCT user_id) FILTER (user_id IN (SELECT user_id FROM offline_log)) AS users_in_offline,
    count(DISTINCT user_id) FILTER (user_id IN (SELECT user_id FROM online_log)) AS users_in_online,
    CASE WHEN table_name <> 'online_log'
        THEN count(DISTINCT merchant_id) FILTER (merchant_id IN (SELECT merchant_id FROM offline_log))
    END AS merchants_in_offline
FROM (VALUES ('offline_log'), ('scoring_log'), ('online_log')) AS names(table_name)
LEFT JOIN logs USING (table_name)
GROUP BY table_name
