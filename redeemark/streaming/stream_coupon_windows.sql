WITH happenings AS (
    SELECT coupon_id, unnest([date_received, date]) AS happened, unnest([true, false]) AS is_receipt
    FROM typed_offline_log
    WHERE coupon_id IS NOT NULL
)
SELECT coupon_id, window_start,
    count(*) FILTER (is_receipt) AS receipts, count(*) FILTER (NOT is_receipt) AS redemptions
FROM (SELECT *, happened - unnest(range(7))::INT AS window_start FROM happenings WHERE happened IS NOT NULL)
GROUP BY ALL
