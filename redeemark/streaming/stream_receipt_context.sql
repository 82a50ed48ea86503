SELECT * EXCLUDE (fold) FROM receipt_context_features WHERE fold = 3
