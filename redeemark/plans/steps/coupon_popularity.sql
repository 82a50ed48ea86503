SELECT fold, user_id, coupon_id, date_received, coupon_count FROM coupon_features
