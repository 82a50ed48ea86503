SELECT fold, user_id, coupon_id, date_received, discount_man FROM coupon_features
