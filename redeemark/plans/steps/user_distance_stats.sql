SELECT fold, user_id, user_min_distance, user_max_distance, user_mean_distance, user_median_distance FROM user_features
