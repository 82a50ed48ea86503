SELECT fold, user_id,
    avg_user_date_datereceived_gap, min_user_date_datereceived_gap, max_user_date_datereceived_gap
FROM user_features
