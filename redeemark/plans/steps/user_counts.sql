SELECT fold, user_id, buy_use_coupon, buy_total, coupon_received FROM user_features
