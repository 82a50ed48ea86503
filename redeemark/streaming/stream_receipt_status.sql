SELECT user_id, coupon_id, date_received, message_id, sent_at, merchant_id, date,
    CASE WHEN date IS NULL THEN 'open' WHEN date - date_received <= 15 THEN 'redeemed' ELSE 'redeemed_late' END
        AS status
FROM latest_messages
