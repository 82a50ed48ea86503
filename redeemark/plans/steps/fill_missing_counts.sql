SELECT * REPLACE (
    coalesce(user_merchant_buy_total, 0) AS user_merchant_buy_total,
    coalesce(user_merchant_received, 0) AS user_merchant_received,
    coalesce(user_merchant_any, 0) AS user_merchant_any
)
FROM attach_pair_profile
