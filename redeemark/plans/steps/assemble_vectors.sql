SELECT fold, user_id, label, [coalesce(cell, -2000000000) FOR cell IN features] AS features FROM training_vectors
