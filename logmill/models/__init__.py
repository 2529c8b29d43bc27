"""Models trained on the log table."""
