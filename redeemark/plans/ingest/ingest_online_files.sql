SELECT file_name, line_no,
    f[1]::BIGINT AS user_id,
    f[2]::BIGINT AS merchant_id,
    f[3]::INT AS action,
    f[4] AS coupon_id,
    f[5] AS discount_rate,
    strptime(f[6], '%Y%m%d')::DATE AS date_received,
    strptime(f[7], '%Y%m%d')::DATE AS date
FROM checked_lines
WHERE log_kind = 'online' AND reason IS NULL
