SELECT DISTINCT fold, user_id, coupon_id, date_received,
    count(*) OVER same AS this_month_user_receive_same_coupon_count,
    count(*) OVER (PARTITION BY fold, user_id) AS this_month_user_receive_all_coupon_count,
    if(count(*) OVER same = 1, -1, (date_received = max(date_received) OVER same)::INT)
        AS this_month_user_receive_same_coupon_lastone,
    if(count(*) OVER same = 1, -1, (date_received = min(date_received) OVER same)::INT)
        AS this_month_user_receive_same_coupon_firstone,
    count(*) OVER (PARTITION BY fold, user_id, date_received) AS this_day_user_receive_all_coupon_count,
    count(*) OVER (PARTITION BY fold, user_id, coupon_id, date_received) AS this_day_user_receive_same_coupon_count,
    coalesce(date_received - max(date_received) OVER earlier, -1)::INT AS day_gap_before,
    coalesce(min(date_received) OVER later - date_received, -1)::INT AS day_gap_after
FROM candidate_rows
WINDOW same AS (PARTITION BY fold, user_id, coupon_id),
    earlier AS (PARTITION BY fold, user_id, coupon_id ORDER BY date_received
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING),
    later AS (PARTITION BY fold, user_id, coupon_id ORDER BY date_received
        RANGE BETWEEN INTERVAL 1 DAY FOLLOWING AND UNBOUNDED FOLLOWING)
