SELECT fold, user_id, count_merchant FROM user_features
