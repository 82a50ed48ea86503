SELECT fold, user_id, coupon_id, date_received,
    this_month_user_receive_same_coupon_lastone
FROM receipt_context_features
