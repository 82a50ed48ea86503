SELECT fold, user_id, coupon_id, date_received,
    (c.day_of_week = 1)::INT AS weekday1,
    (c.day_of_week = 2)::INT AS weekday2,
    (c.day_of_week = 3)::INT AS weekday3,
    (c.day_of_week = 4)::INT AS weekday4,
    (c.day_of_week = 5)::INT AS weekday5,
    (c.day_of_week = 6)::INT AS weekday6,
    (c.day_of_week = 7)::INT AS weekday7
FROM coupon_features AS c
