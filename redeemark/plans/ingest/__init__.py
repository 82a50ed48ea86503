"""Load raw CSV exports into typed tables and quarantine invalid lines."""
