WITH raw AS (
    SELECT 'offline_log' AS table_name, * FROM offline_log
    UNION ALL BY NAME
    SELECT 'scoring_log' AS table_name, * FROM scoring_log
),
read AS (
    SELECT *,
        CASE WHEN regexp_full_match(date_received, '(19|20)[0-9]{6}')
            THEN try_strptime(date_received, '%Y%m%d')::DATE END AS received,
        CASE WHEN regexp_full_match(date, '(19|20)[0-9]{6}') THEN try_strptime(date, '%Y%m%d')::DATE END AS bought,
        try_cast(regexp_extract(discount_rate, '^([0-9]{1,9}):([0-9]{1,9})$', 1) AS INT) AS spend,
        try_cast(regexp_extract(discount_rate, '^([0-9]{1,9}):([0-9]{1,9})$', 2) AS INT) AS saving,
        try_cast(regexp_extract(discount_rate, '^[0-9]{1,9}(\.[0-9]{1,9})?$') AS DOUBLE) AS plain,
        row_number() OVER (
            PARTITION BY table_name, user_id, merchant_id, coupon_id, discount_rate, distance, date_received, date
        ) AS copy_no,
        count(DISTINCT merchant_id) OVER (PARTITION BY table_name, coupon_id) AS merchants
    FROM raw
),
counts AS (
    SELECT table_name, count(user_id) AS total_rows,
        count(*) FILTER (copy_no > 1) AS repeated_row,
        count(*) FILTER (
            (received IS NULL AND date_received NOT IN ('', 'null')) OR (bought IS NULL AND date NOT IN ('', 'null'))
        ) AS bad_date,
        count(*) FILTER (NOT regexp_full_match(distance, '|null|-?[0-9]{1,9}')) AS bad_distance,
        count(*) FILTER (spend IS NULL AND plain IS NULL AND discount_rate NOT IN ('', 'null')) AS bad_discount,
        count(*) FILTER (spend = 0 OR saving > spend OR plain > 1) AS impossible_discount,
        count(*) FILTER ((coupon_id IS NULL) <> (received IS NULL)) AS half_receipt,
        count(*) FILTER (bought < received) AS early_purchase,
        count(user_id) FILTER (received IS NULL AND bought IS NULL) AS no_day,
        count(coupon_id) FILTER (merchants > 1) AS shared_coupon
    FROM (VALUES ('offline_log'), ('scoring_log')) AS names(table_name) LEFT JOIN read USING (table_name)
    GROUP BY table_name
)
SELECT table_name, check_name, failing_rows, total_rows
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name, total_rows)) INTO NAME check_name VALUE failing_rows)
