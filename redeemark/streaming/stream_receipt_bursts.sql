WITH paused AS (
    SELECT *, date_received - lag(date_received) OVER (PARTITION BY user_id ORDER BY date_received) AS pause
    FROM typed_scoring_log
    WHERE date_received IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 3) OVER (PARTITION BY user_id ORDER BY date_received) AS burst FROM paused
)
SELECT user_id, min(date_received) AS first_day, max(date_received) AS last_day, count(*) AS receipts,
    count(DISTINCT coupon_id) AS coupons, count(DISTINCT merchant_id) AS merchants
FROM numbered
GROUP BY user_id, burst
