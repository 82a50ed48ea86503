SELECT * EXCLUDE (fold) FROM candidate_rows WHERE fold = 1
