"""Readers for database tables, JSON and CSV exports, and Parquet extracts."""
