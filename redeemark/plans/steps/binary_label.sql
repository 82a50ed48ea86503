SELECT * REPLACE (greatest(label, 0) AS label) FROM redemption_label
