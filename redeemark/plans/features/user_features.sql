WITH marked AS (
    SELECT *, date IS NOT NULL AND coupon_id IS NOT NULL AS used, if(used, nullif(distance, -1), NULL) AS travelled
    FROM history_rows
)
SELECT fold, user_id,
    count(DISTINCT merchant_id) FILTER (date IS NOT NULL) AS count_merchant,
    min(travelled) AS user_min_distance,
    max(travelled) AS user_max_distance,
    avg(travelled) AS user_mean_distance,
    median(travelled)::DOUBLE AS user_median_distance,
    count(*) FILTER (used) AS buy_use_coupon,
    count(date) AS buy_total,
    count(coupon_id) AS coupon_received,
    avg(date - date_received) AS avg_user_date_datereceived_gap,
    min(date - date_received)::INT AS min_user_date_datereceived_gap,
    max(date - date_received)::INT AS max_user_date_datereceived_gap,
    buy_use_coupon / nullif(buy_total, 0) AS buy_use_coupon_rate,
    buy_use_coupon / nullif(coupon_received, 0) AS user_coupon_transfer_rate
FROM marked
GROUP BY fold, user_id
