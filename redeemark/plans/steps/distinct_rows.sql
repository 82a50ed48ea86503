SELECT DISTINCT * FROM candidate_rows
