SELECT DISTINCT * EXCLUDE (coupon_id, date_received) FROM receipt_vectors WHERE fold IN (1, 2)
