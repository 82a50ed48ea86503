SELECT label, * EXCLUDE (fold, user_id, day_gap_before, day_gap_after, label) FROM model_input
