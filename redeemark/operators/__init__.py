"""Reusable DataFrame transformations: folds, feature tables, assembly, exact order statistics and graphs."""
