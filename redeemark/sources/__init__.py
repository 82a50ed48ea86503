"""Readers for the logs and their raw exports, and crash-safe table writers."""
