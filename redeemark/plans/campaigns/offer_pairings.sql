-- Each user of fold 3's history with every offer of their merchants, as candidates. The coupon numbers the offer.
WITH decoded AS (
    SELECT DISTINCT merchant_id, discount_rate,
        try_cast(regexp_extract(discount_rate, '^([0-9]{1,9}):([0-9]{1,9})$', 1) AS INT) AS spend,
        try_cast(regexp_extract(discount_rate, '^([0-9]{1,9}):([0-9]{1,9})$', 2) AS INT) AS saving,
        try_cast(regexp_extract(discount_rate, '^[0-9]{1,9}(\.[0-9]{1,9})?$') AS DOUBLE) AS plain,
        coalesce(plain, 1 - saving / nullif(spend, 0)) AS rate
    FROM typed_scoring_log
),
numbered AS (
    SELECT merchant_id, discount_rate, row_number() OVER (ORDER BY merchant_id, discount_rate) AS coupon_id
    FROM decoded
    WHERE rate > 0 AND rate < 1
),
visits AS (
    SELECT fold, user_id, merchant_id, min(nullif(distance, -1)) AS distance
    FROM history_rows
    WHERE fold = 3
    GROUP BY ALL
)
SELECT fold, user_id, merchant_id, coupon_id, discount_rate, distance, DATE '2016-08-01' AS date_received,
    NULL::DATE AS date
FROM visits JOIN numbered USING (merchant_id)
