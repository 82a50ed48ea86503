WITH cells AS (
    SELECT
        unnest(['user_id', 'coupon_id', 'date_received', 'label']) AS column_name,
        unnest([user_id, coupon_id, strftime(date_received, '%Y%m%d')::DOUBLE, label]) AS value
    FROM rank_redemptions
)
SELECT column_name, count(value) AS value_count, avg(value) AS mean_value, stddev_samp(value) AS stddev_value,
    min(value) AS min_value,
    quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
    max(value) AS max_value
FROM (VALUES ('user_id'), ('coupon_id'), ('date_received'), ('label')) AS names(column_name)
LEFT JOIN cells USING (column_name)
GROUP BY column_name
