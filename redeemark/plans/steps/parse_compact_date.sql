SELECT user_id, date_received, date,
    CASE WHEN regexp_full_match(date_received, '(19|20)[0-9]{6}') THEN try_strptime(date_received, '%Y%m%d')::DATE END
        AS received_on,
    CASE WHEN regexp_full_match(date, '(19|20)[0-9]{6}') THEN try_strptime(date, '%Y%m%d')::DATE END AS bought_on
FROM offline_log
