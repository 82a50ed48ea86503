SELECT fold, log.*
FROM typed_offline_log AS log
JOIN fold_windows ON date_received BETWEEN candidates_first AND candidates_last
UNION ALL
SELECT 3, *, NULL FROM typed_scoring_log WHERE date_received IS NOT NULL
