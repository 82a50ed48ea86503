SELECT fold, user_id, coupon_id,
    string_agg(strftime(date_received, '%Y%m%d'), ':' ORDER BY date_received) AS dates,
    count(*) AS receive_number
FROM candidate_rows
GROUP BY ALL
