WITH messages AS (
    SELECT message_id, merchant_id, (sent_at::DATE - date)::INT AS lag, count(*) AS deliveries
    FROM typed_offline_feed
    WHERE date IS NOT NULL
    GROUP BY ALL
)
SELECT merchant_id, count(*) AS messages, sum(deliveries - 1)::BIGINT AS redeliveries,
    count(*) FILTER (lag > 0) AS late_messages,
    list(lag ORDER BY lag)[(50 * count(*) + 99) // 100] AS median_lag,
    list(lag ORDER BY lag)[(95 * count(*) + 99) // 100] AS p95_lag,
    max(lag) AS max_lag
FROM messages
GROUP BY merchant_id
