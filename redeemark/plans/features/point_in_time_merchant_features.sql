SELECT merchant_id, as_of,
    count(coupon_id) FILTER (as_of - date_received BETWEEN 16 AND 119) AS matured_receipts,
    count(coupon_id) FILTER (as_of - date_received BETWEEN 16 AND 119 AND date - date_received <= 15)
        AS matured_redemptions,
    matured_redemptions / nullif(matured_receipts, 0) AS matured_rate,
    count(DISTINCT user_id) FILTER (as_of - date BETWEEN 1 AND 104) AS buyers,
    (median(nullif(distance, -1)) FILTER (as_of - date BETWEEN 1 AND 104 AND coupon_id IS NOT NULL))::DOUBLE
        AS median_distance
FROM (SELECT DISTINCT merchant_id, as_of FROM receipt_days)
LEFT JOIN typed_offline_log USING (merchant_id)
GROUP BY merchant_id, as_of
