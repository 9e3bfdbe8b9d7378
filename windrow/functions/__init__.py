"""Column expressions for time arithmetic, the wire format, user IDs and report formatting."""
