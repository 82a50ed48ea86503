"""Score new receipts with a stored model, export the ranking, and explain or calibrate the scores.

These jobs use ``model_trees`` from the data directory, or the latest model in ``model_dir`` if provided.
"""
