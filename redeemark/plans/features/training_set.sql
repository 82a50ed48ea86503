SELECT * EXCLUDE (coupon_id, date_received) FROM featured_receipts WHERE fold IN (1, 2)
