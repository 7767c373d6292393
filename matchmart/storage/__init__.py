"""Sinks: crash-safe Parquet tables and shared scratch space."""
