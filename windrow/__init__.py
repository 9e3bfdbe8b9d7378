"""Produce, consume and audit streams of numbered JSON messages with PySpark."""
