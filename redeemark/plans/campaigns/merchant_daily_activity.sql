WITH happenings AS (
    SELECT *
    FROM (
        SELECT merchant_id, date_received AS activity_day, 'receipt' AS kind
        FROM typed_offline_log WHERE coupon_id IS NOT NULL
        UNION ALL
        SELECT merchant_id, date, if(coupon_id IS NULL, 'plain', 'redemption') FROM typed_offline_log
    )
    WHERE activity_day BETWEEN DATE '2016-01-01' AND DATE '2016-06-30'
),
calendar AS (
    SELECT merchant_id,
        unnest(generate_series(min(activity_day), max(activity_day), INTERVAL 1 DAY))::DATE AS activity_day
    FROM happenings
    GROUP BY merchant_id
),
daily AS (
    SELECT merchant_id, activity_day, count(*) FILTER (kind = 'receipt') AS receipts,
        count(*) FILTER (kind <> 'receipt') AS purchases, count(*) FILTER (kind = 'redemption') AS redemptions
    FROM calendar LEFT JOIN happenings USING (merchant_id, activity_day)
    GROUP BY ALL
)
SELECT *, (sum(purchases) OVER week)::BIGINT AS purchases_7d,
    sum(redemptions) OVER week / nullif(purchases_7d, 0) AS coupon_share_7d
FROM daily
WINDOW week AS (PARTITION BY merchant_id ORDER BY activity_day ROWS 6 PRECEDING)
