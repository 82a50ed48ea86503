SELECT user_id, r.merchant_id, as_of AS date_received,
    count(coupon_id) FILTER (as_of - log.date_received BETWEEN 1 AND 104) AS user_receipts,
    count(*) FILTER (as_of - date BETWEEN 1 AND 104) AS user_purchases,
    count(coupon_id) FILTER (as_of - date BETWEEN 1 AND 104) AS user_redemptions,
    count(*) FILTER (as_of - date BETWEEN 1 AND 104 AND log.merchant_id = r.merchant_id) AS pair_purchases,
    (min(as_of - date) FILTER (date < as_of))::INT AS days_since_purchase
FROM receipt_days AS r
LEFT JOIN typed_offline_log AS log USING (user_id)
GROUP BY user_id, r.merchant_id, as_of
