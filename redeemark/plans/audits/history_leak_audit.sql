SELECT fold, merchant_id, count(*) AS received,
    count(*) FILTER (date <= history_last) AS redeemed,
    count(*) FILTER (date > history_last) AS left_out,
    redeemed / received AS known_rate,
    redeemed / nullif(received - left_out, 0) AS leaky_rate
FROM typed_offline_log
JOIN fold_windows ON date_received BETWEEN history_first AND history_last
WHERE coupon_id IS NOT NULL
GROUP BY fold, merchant_id
