WITH best AS (
    SELECT * FROM rank_redemptions
    QUALIFY row_number() OVER (PARTITION BY coupon_id, user_id ORDER BY label DESC, date_received DESC) = 1
)
SELECT coupon_id, (row_number() OVER (PARTITION BY coupon_id ORDER BY label DESC, user_id))::INT AS rank_no,
    user_id, date_received, label, count(*) OVER (PARTITION BY coupon_id) AS holders
FROM best
QUALIFY rank_no <= 10
