"""Low-cost approximations with known error bounds, computed from bounded-size summaries."""
