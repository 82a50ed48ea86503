-- The days on which a user got a coupon of a merchant, in either log.
SELECT DISTINCT user_id, merchant_id, date_received AS as_of
FROM (SELECT * FROM typed_offline_log UNION ALL BY NAME SELECT * FROM typed_scoring_log)
WHERE coupon_id IS NOT NULL AND date_received IS NOT NULL
