"""Prepare web pages, documents and conversations as training data for language models.

Each operator takes and returns DataFrames. ``jobs`` applies them to the tables in a data directory.
"""
