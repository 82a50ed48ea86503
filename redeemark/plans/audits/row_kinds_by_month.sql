SELECT coalesce(strftime(coalesce(date, date_received), '%Y-%m'), 'unknown') AS log_month,
    count(*) AS row_count,
    count(date) AS purchases,
    count(coupon_id) AS receipts,
    count(date) FILTER (coupon_id IS NOT NULL) AS redemptions,
    count(date) FILTER (date_received IS NOT NULL) AS dated_purchases,
    count(date) FILTER (coupon_id IS NULL) AS plain_purchases
FROM typed_offline_log
GROUP BY ALL
