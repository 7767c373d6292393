"""Spark MLlib models for player name resolution and innings forecasting."""
