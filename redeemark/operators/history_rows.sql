SELECT fold, log.*
FROM typed_offline_log AS log
JOIN fold_windows ON coalesce(date, date_received) BETWEEN history_first AND history_last
