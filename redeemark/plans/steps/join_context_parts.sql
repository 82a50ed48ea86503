SELECT fold, user_id, coupon_id, date_received,
    this_month_user_receive_same_coupon_count, this_month_user_receive_all_coupon_count,
    this_day_user_receive_all_coupon_count, this_day_user_receive_same_coupon_count
FROM receipt_context_features
