SELECT fold, user_id, coupon_id, date_received, (day_of_week IN (6, 7))::INT AS is_weekend FROM coupon_features
