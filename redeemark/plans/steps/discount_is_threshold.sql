SELECT fold, user_id, coupon_id, date_received, is_man_jian FROM coupon_features
