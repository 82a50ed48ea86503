SELECT fold, user_id, coupon_id, date_received, discount_jian FROM coupon_features
