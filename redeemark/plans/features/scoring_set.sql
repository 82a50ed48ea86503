SELECT * EXCLUDE (fold, label) FROM featured_receipts WHERE fold = 3
