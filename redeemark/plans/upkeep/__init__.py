"""Incremental updates to the stored log and profiles."""
