SELECT fold, 'history' AS role, * EXCLUDE (fold) FROM history_rows
UNION ALL
SELECT fold, 'candidate', * EXCLUDE (fold) FROM candidate_rows
