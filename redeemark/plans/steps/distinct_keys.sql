SELECT DISTINCT fold, user_id, merchant_id FROM history_rows
