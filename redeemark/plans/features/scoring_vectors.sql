SELECT DISTINCT * EXCLUDE (label) FROM receipt_vectors WHERE fold = 3
