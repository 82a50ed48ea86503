SELECT merchant_id, coupon_id, min(date_received) AS first_received, max(date_received) AS last_received,
    count(*) AS receipts, count(DISTINCT user_id) AS users,
    count(*) FILTER (date - date_received <= 15) AS redeemed_in_time,
    count(*) FILTER (date - date_received > 15) AS redeemed_late,
    redeemed_in_time / receipts AS redemption_rate,
    median(date - date_received)::DOUBLE AS median_delay,
    coalesce(
        sum(try_cast(regexp_extract(discount_rate, '^[0-9]{1,9}:([0-9]{1,9})$', 1) AS INT)) FILTER (date IS NOT NULL), 0
    )::BIGINT AS total_saving
FROM typed_offline_log
WHERE coupon_id IS NOT NULL AND date_received IS NOT NULL
GROUP BY merchant_id, coupon_id
