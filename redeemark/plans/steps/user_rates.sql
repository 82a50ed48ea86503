SELECT fold, user_id, buy_use_coupon_rate, user_coupon_transfer_rate FROM user_features
