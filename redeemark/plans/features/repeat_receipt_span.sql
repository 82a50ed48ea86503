SELECT fold, user_id, coupon_id,
    count(*) AS receive_number, min(date_received) AS min_date_received, max(date_received) AS max_date_received
FROM candidate_rows
GROUP BY ALL
HAVING count(*) > 1
