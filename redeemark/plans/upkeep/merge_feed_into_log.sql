SELECT log.* REPLACE (if(message_id IS NULL, log.date, message.date) AS date),
    if(message_id IS NULL, 'kept', 'matched') AS outcome
FROM typed_offline_log AS log
LEFT JOIN latest_messages AS message USING (user_id, coupon_id, date_received)
UNION ALL BY NAME
SELECT * EXCLUDE (message_id, sent_at), 'inserted' AS outcome
FROM latest_messages ANTI JOIN typed_offline_log USING (user_id, coupon_id, date_received)
UNION ALL BY NAME
SELECT * EXCLUDE (message_id, sent_at), 'inserted' AS outcome
FROM (SELECT DISTINCT * FROM typed_offline_feed WHERE coupon_id IS NULL OR date_received IS NULL)
