SELECT merchant_id, date,
    count(*) FILTER (sent_at::DATE - date <= 3) AS reported_sales,
    count(coupon_id) FILTER (sent_at::DATE - date <= 3) AS coupon_sales,
    count(*) FILTER (sent_at::DATE - date > 3) AS late_reports
FROM stream_feed_dedupe
WHERE date IS NOT NULL
GROUP BY ALL
