SELECT fold, user_id, merchant_id,
    user_merchant_buy_total, user_merchant_received, user_merchant_buy_use_coupon, user_merchant_any,
    user_merchant_buy_common
FROM pair_features
