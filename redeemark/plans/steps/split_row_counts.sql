SELECT role, fold, count(*) AS row_count FROM sliding_folds GROUP BY ALL
