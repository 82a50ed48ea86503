SELECT row_number() OVER (ORDER BY coupon_id, label, user_id, date_received) AS line_no, * FROM rank_redemptions
