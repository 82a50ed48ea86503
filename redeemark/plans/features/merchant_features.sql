WITH marked AS (
    SELECT *, date IS NOT NULL AND coupon_id IS NOT NULL AS used, if(used, nullif(distance, -1), NULL) AS travelled
    FROM history_rows
)
SELECT fold, merchant_id,
    nullif(count(date), 0) AS total_sales,
    count(*) FILTER (used) AS sales_use_coupon,
    count(coupon_id) AS total_coupon,
    min(travelled) AS merchant_min_distance,
    max(travelled) AS merchant_max_distance,
    avg(travelled) AS merchant_mean_distance,
    median(travelled)::DOUBLE AS merchant_median_distance,
    sales_use_coupon / nullif(total_coupon, 0) AS merchant_coupon_transfer_rate,
    sales_use_coupon / total_sales AS coupon_rate
FROM marked
GROUP BY fold, merchant_id
