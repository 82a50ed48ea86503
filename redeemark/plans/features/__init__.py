"""Build folds, feature tables, and training and scoring sets from the logs."""
