SELECT fold, user_id, coupon_id, date_received, day_gap_after FROM receipt_context_features
