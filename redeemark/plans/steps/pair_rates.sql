SELECT fold, user_id, merchant_id,
    user_merchant_coupon_transfer_rate, user_merchant_coupon_buy_rate, user_merchant_rate,
    user_merchant_common_buy_rate
FROM pair_features
