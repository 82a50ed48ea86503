"""Evaluate how well the stored model and simple baselines rank redemptions."""
