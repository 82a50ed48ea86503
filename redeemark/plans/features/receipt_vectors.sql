-- The rows of the training set and the scoring set with their model inputs as one list.
SELECT fold, user_id, coupon_id, date_received, day_gap_before, day_gap_after, greatest(label, 0) AS label, [
    discount_rate, distance, day_of_month, days_distance, discount_man, discount_jian, is_man_jian, total_sales,
    sales_use_coupon, total_coupon, merchant_min_distance, merchant_max_distance, merchant_mean_distance,
    merchant_median_distance, merchant_coupon_transfer_rate, coupon_rate, count_merchant, user_min_distance,
    user_max_distance, user_mean_distance, user_median_distance, buy_use_coupon, buy_total, coupon_received,
    avg_user_date_datereceived_gap, min_user_date_datereceived_gap, max_user_date_datereceived_gap,
    buy_use_coupon_rate, user_coupon_transfer_rate, user_merchant_buy_total, user_merchant_received,
    user_merchant_buy_use_coupon, user_merchant_any, user_merchant_buy_common, user_merchant_coupon_transfer_rate,
    user_merchant_coupon_buy_rate, user_merchant_rate, user_merchant_common_buy_rate,
    this_month_user_receive_same_coupon_count, this_month_user_receive_all_coupon_count,
    this_month_user_receive_same_coupon_lastone, this_month_user_receive_same_coupon_firstone,
    this_day_user_receive_all_coupon_count, this_day_user_receive_same_coupon_count, is_weekend, weekday1, weekday2,
    weekday3, weekday4, weekday5, weekday6, weekday7
]::DOUBLE[] AS features
FROM featured_receipts
