WITH watched AS (
    SELECT
        CASE
            WHEN regexp_full_match(discount_rate, '[0-9]{1,9}:[0-9]{1,9}') THEN 'threshold'
            WHEN regexp_full_match(discount_rate, '[0-9]{1,9}(\.[0-9]{1,9})?') THEN 'rate'
            ELSE 'unknown'
        END AS offer_kind,
        coalesce(date <= DATE '2016-06-30', false) AS was_redeemed,
        if(was_redeemed, greatest(date - date_received, 0), DATE '2016-06-30' - date_received)::INT AS waited
    FROM typed_offline_log
    WHERE coupon_id IS NOT NULL AND date_received <= DATE '2016-06-30'
),
steps AS (
    SELECT offer_kind, delay_days,
        count(*) FILTER (waited >= delay_days) AS at_risk,
        count(*) FILTER (waited = delay_days AND was_redeemed) AS redeemed
    FROM (SELECT DISTINCT offer_kind, waited AS delay_days FROM watched WHERE was_redeemed)
    JOIN watched USING (offer_kind)
    GROUP BY ALL
)
SELECT *, 1 - product(1 - redeemed / at_risk) OVER (PARTITION BY offer_kind ORDER BY delay_days) AS cumulative_share
FROM steps
