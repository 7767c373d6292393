"""Batch job orchestration: output tables, step ordering and failure recovery."""
