"""Column expressions for field parsing, discount parsing, date features and redemption outcomes."""
