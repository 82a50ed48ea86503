SELECT fold, user_id,
    count(*) AS online_rows,
    count(*) FILTER (action = 0) AS online_clicks,
    count(*) FILTER (action = 1) AS online_purchases,
    count(coupon_id) AS online_coupons,
    count(coupon_id) FILTER (action = 1) AS online_coupon_purchases,
    count(DISTINCT merchant_id) FILTER (action = 1) AS online_merchants,
    online_coupon_purchases / nullif(online_purchases, 0) AS online_coupon_buy_rate,
    online_coupon_purchases / nullif(online_coupons, 0) AS online_transfer_rate
FROM typed_online_log
JOIN fold_windows ON coalesce(date, date_received) BETWEEN history_first AND history_last
GROUP BY fold, user_id
