SELECT feature, score FROM feature_split_counts ORDER BY rank_no
