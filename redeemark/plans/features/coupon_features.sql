WITH offers AS (
    SELECT *,
        try_cast(regexp_extract(discount_rate, '^([0-9]{1,9}):([0-9]{1,9})$', 1) AS INT) AS spend,
        try_cast(regexp_extract(discount_rate, '^([0-9]{1,9}):([0-9]{1,9})$', 2) AS INT) AS saving,
        try_cast(regexp_extract(discount_rate, '^[0-9]{1,9}(\.[0-9]{1,9})?$') AS DOUBLE) AS plain
    FROM candidate_rows
)
SELECT fold, user_id, merchant_id, coupon_id,
    coalesce(plain, 1 - saving / nullif(spend, 0)) AS discount_rate,
    distance, date_received, date,
    isodow(date_received)::INT AS day_of_week,
    day(date_received)::INT AS day_of_month,
    (date_received - DATE '2016-06-30')::INT AS days_distance,
    spend AS discount_man,
    saving AS discount_jian,
    CASE WHEN spend IS NOT NULL THEN 1 WHEN plain IS NOT NULL THEN 0 END AS is_man_jian,
    count(*) OVER (PARTITION BY fold, coupon_id) AS coupon_count
FROM offers
