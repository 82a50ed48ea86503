SELECT fold, user_id, coupon_id, date_received, days_distance FROM coupon_features
