SELECT fold, user_id, coupon_id, date_received, day_of_week FROM coupon_features
