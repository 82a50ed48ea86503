-- The till feed with its text fields read.
SELECT * REPLACE (
    nullif(nullif(discount_rate, ''), 'null') AS discount_rate,
    CASE WHEN regexp_full_match(distance, '-?[0-9]{1,9}') THEN try_cast(distance AS INT) END AS distance,
    CASE WHEN regexp_full_match(date_received, '(19|20)[0-9]{6}') THEN try_strptime(date_received, '%Y%m%d')::DATE END
        AS date_received,
    CASE WHEN regexp_full_match(date, '(19|20)[0-9]{6}') THEN try_strptime(date, '%Y%m%d')::DATE END
        AS date
)
FROM offline_feed
