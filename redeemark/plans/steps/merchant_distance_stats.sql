SELECT fold, merchant_id,
    merchant_min_distance, merchant_max_distance, merchant_mean_distance, merchant_median_distance
FROM merchant_features
