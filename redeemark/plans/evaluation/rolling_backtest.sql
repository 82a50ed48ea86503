WITH trials AS (
    SELECT DATE '2016-04-14' + 7 * week::INT AS cutoff, unnest(['merchant', 'user', 'pair']) AS baseline
    FROM range(5) AS weeks(week)
),
keyed AS (
    SELECT *,
        unnest(['merchant', 'user', 'pair']) AS baseline,
        unnest([[merchant_id], [user_id], [user_id, merchant_id]]) AS key
    FROM typed_offline_log
    WHERE coupon_id IS NOT NULL
),
rates AS (
    SELECT cutoff, baseline, key, count(date) / count(*) AS rate
    FROM keyed JOIN trials USING (baseline)
    WHERE cutoff - coalesce(date, date_received) BETWEEN 1 AND 104
    GROUP BY ALL
),
ranked AS (
    SELECT cutoff, baseline, rate, coalesce(date - date_received <= 15, false)::INT AS label,
        rank() OVER (PARTITION BY cutoff, baseline ORDER BY rate NULLS FIRST)
            + (count(*) OVER (PARTITION BY cutoff, baseline, rate) - 1) / 2 AS mid_rank
    FROM keyed JOIN trials USING (baseline) LEFT JOIN rates USING (cutoff, baseline, key)
    WHERE date_received - cutoff BETWEEN 0 AND 30
)
SELECT cutoff, baseline, count(label) AS candidates, count(*) FILTER (label = 1) AS positives, count(rate) AS covered,
    (avg(mid_rank) FILTER (label = 1) - (sum(label) + 1) / 2) / nullif(sum(1 - label), 0) AS auc
FROM trials LEFT JOIN ranked USING (cutoff, baseline)
GROUP BY ALL
