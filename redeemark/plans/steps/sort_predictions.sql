SELECT * FROM rank_redemptions ORDER BY coupon_id, label, user_id, date_received
