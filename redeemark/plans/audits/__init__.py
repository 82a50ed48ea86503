"""Data quality checks on the logs, folds and model inputs, to run before relying on a model."""
