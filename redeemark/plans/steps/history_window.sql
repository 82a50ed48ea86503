SELECT * EXCLUDE (fold) FROM history_rows WHERE fold = 1
