WITH stored AS (
    SELECT fold, role AS table_name, [UNPACK(COLUMNS(*)::VARCHAR)] AS cells FROM sliding_folds
    UNION ALL SELECT fold, 'receipt_context_features', [UNPACK(COLUMNS(*)::VARCHAR)] FROM receipt_context_features
    UNION ALL SELECT fold, 'coupon_features', [UNPACK(COLUMNS(*)::VARCHAR)] FROM coupon_features
    UNION ALL SELECT fold, 'user_features', [UNPACK(COLUMNS(*)::VARCHAR)] FROM user_features
    UNION ALL SELECT fold, 'pair_features', [UNPACK(COLUMNS(*)::VARCHAR)] FROM pair_features
    UNION ALL SELECT fold, 'merchant_features', [UNPACK(COLUMNS(*)::VARCHAR)] FROM merchant_features
),
expected AS (
    SELECT fold, unnest([
        'history', 'candidate', 'receipt_context_features', 'coupon_features', 'user_features', 'pair_features',
        'merchant_features'
    ]) AS table_name
    FROM fold_windows
)
SELECT fold, table_name, count(cells) AS row_count,
    coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS null_cells
FROM expected LEFT JOIN stored USING (fold, table_name)
GROUP BY ALL
