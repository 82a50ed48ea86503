SELECT * EXCLUDE (fold) FROM training_set
