"""Source data quality checks: keys, validation rules, coverage and changes between extracts."""
