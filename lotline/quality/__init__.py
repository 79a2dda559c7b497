"""Data quality checks and monitors for loads, rules and sources."""
