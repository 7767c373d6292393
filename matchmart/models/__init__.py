"""The mart's models: pure functions from captured rows to mart rows."""
