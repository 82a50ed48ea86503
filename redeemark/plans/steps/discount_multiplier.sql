SELECT fold, user_id, coupon_id, date_received, discount_rate FROM coupon_features
