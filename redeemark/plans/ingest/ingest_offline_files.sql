SELECT file_name, line_no,
    f[1]::BIGINT AS user_id,
    f[2]::BIGINT AS merchant_id,
    f[3]::BIGINT AS coupon_id,
    f[4] AS discount_rate,
    f[5]::INT AS distance,
    strptime(f[6], '%Y%m%d')::DATE AS date_received,
    strptime(f[7], '%Y%m%d')::DATE AS date
FROM checked_lines
WHERE log_kind = 'offline' AND reason IS NULL
