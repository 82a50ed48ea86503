SELECT fold, user_id,
    buy_use_coupon, buy_total, coupon_received, user_min_distance, user_max_distance, user_mean_distance,
    user_median_distance
FROM user_features
