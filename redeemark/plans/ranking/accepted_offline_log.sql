-- The accepted export lines in the form of offline_log. The ranking from a drop folder reads these in its place.
SELECT user_id, merchant_id, coupon_id, discount_rate, distance::VARCHAR AS distance,
    strftime(date_received, '%Y%m%d') AS date_received, strftime(date, '%Y%m%d') AS date
FROM ingest_offline_files
