"""Reports and models for coupon campaign planning."""
