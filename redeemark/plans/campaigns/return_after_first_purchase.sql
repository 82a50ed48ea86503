WITH firsts AS (
    SELECT user_id, merchant_id, date AS first_day, bool_or(coupon_id IS NOT NULL) AS with_coupon
    FROM typed_offline_log
    WHERE date IS NOT NULL
    GROUP BY user_id, merchant_id, date
    QUALIFY row_number() OVER (PARTITION BY user_id, merchant_id ORDER BY date) = 1
)
SELECT merchant_id, with_coupon, count(DISTINCT user_id) AS customers,
    count(DISTINCT user_id) FILTER (date - first_day BETWEEN 1 AND 30) AS returned,
    count(DISTINCT user_id) FILTER (date - first_day BETWEEN 1 AND 30 AND coupon_id IS NULL) AS returned_full_price,
    returned / customers AS return_rate
FROM firsts JOIN typed_offline_log USING (user_id, merchant_id)
WHERE first_day <= DATE '2016-05-31'
GROUP BY merchant_id, with_coupon
