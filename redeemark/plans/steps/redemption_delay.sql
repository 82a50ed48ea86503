SELECT user_id, coupon_id, date_received, (date - date_received)::INT AS delay
FROM typed_offline_log
WHERE delay IS NOT NULL
