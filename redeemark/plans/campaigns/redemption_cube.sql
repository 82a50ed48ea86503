WITH settled AS (
    SELECT user_id, date - date_received <= 15 AS in_time,
        CASE
            WHEN regexp_full_match(discount_rate, '[0-9]{1,9}:[0-9]{1,9}')
                THEN split_part(discount_rate, ':', 1)::INT::VARCHAR
            WHEN regexp_full_match(discount_rate, '[0-9]{1,9}(\.[0-9]{1,9})?') THEN 'none'
            ELSE 'unknown'
        END AS s,
        coalesce(nullif(distance, -1)::VARCHAR, 'unknown') AS d,
        isodow(date_received)::VARCHAR AS w
    FROM typed_offline_log
    WHERE coupon_id IS NOT NULL AND date_received <= DATE '2016-06-15'
)
SELECT coalesce(s, 'all') AS spend, coalesce(d, 'all') AS distance, coalesce(w, 'all') AS weekday,
    count(*) AS receipts, count(DISTINCT user_id) AS users, count(*) FILTER (in_time) AS redeemed,
    redeemed / receipts AS redemption_rate
FROM settled
GROUP BY CUBE (s, d, w)
HAVING count(*) > 0
