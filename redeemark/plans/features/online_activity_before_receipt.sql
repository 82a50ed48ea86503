SELECT c.fold, c.user_id, c.date_received,
    count(*) FILTER (action = 0 AND c.date_received - date <= 7) AS clicks_7d,
    count(*) FILTER (action = 1 AND c.date_received - date <= 30) AS purchases_30d,
    min(c.date_received - date)::INT AS days_since_online,
    first(merchant_id ORDER BY date DESC, merchant_id) AS last_online_merchant_id
FROM (SELECT DISTINCT fold, user_id, date_received FROM candidate_rows) AS c
LEFT JOIN typed_online_log AS o ON o.user_id = c.user_id AND action IN (0, 1) AND date < c.date_received
GROUP BY ALL
