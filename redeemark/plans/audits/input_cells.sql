-- One row per model input of every row of the training set and the scoring set.
SELECT fold, feature, features[place] AS value FROM receipt_vectors JOIN input_names ON place <= len(features)
