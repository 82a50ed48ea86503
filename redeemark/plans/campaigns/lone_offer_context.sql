-- The context of each pairing as its user's only receipt.
SELECT fold, user_id, coupon_id, date_received,
    1 AS this_month_user_receive_same_coupon_count, 1 AS this_month_user_receive_all_coupon_count,
    -1 AS this_month_user_receive_same_coupon_lastone, -1 AS this_month_user_receive_same_coupon_firstone,
    1 AS this_day_user_receive_all_coupon_count, 1 AS this_day_user_receive_same_coupon_count,
    -1 AS day_gap_before, -1 AS day_gap_after
FROM offer_pairings
