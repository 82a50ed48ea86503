SELECT fold, user_id, merchant_id,
    nullif(count(date), 0) AS user_merchant_buy_total,
    nullif(count(coupon_id), 0) AS user_merchant_received,
    count(date - date_received) AS user_merchant_buy_use_coupon,
    count(*) AS user_merchant_any,
    count(date) FILTER (coupon_id IS NULL) AS user_merchant_buy_common,
    user_merchant_buy_use_coupon / user_merchant_received AS user_merchant_coupon_transfer_rate,
    user_merchant_buy_use_coupon / user_merchant_buy_total AS user_merchant_coupon_buy_rate,
    user_merchant_buy_total / user_merchant_any AS user_merchant_rate,
    user_merchant_buy_common / user_merchant_buy_total AS user_merchant_common_buy_rate
FROM history_rows
GROUP BY fold, user_id, merchant_id
