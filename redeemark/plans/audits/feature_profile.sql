SELECT fold, feature, count(*) AS row_count, count(*) - count(value) AS null_count,
    min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value, stddev_samp(value) AS stddev_value
FROM input_cells
GROUP BY ALL
