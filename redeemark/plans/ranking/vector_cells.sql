SELECT vector_id, feature, features[place] AS value FROM numbered_vectors JOIN input_names ON place <= len(features)
