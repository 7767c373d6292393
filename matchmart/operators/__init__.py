"""Generic DataFrame operators that take column names and contain no cricket-specific logic."""
