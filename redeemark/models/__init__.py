"""Boosted tree models: serialization, scoring, explanation and distributed training."""
