"""Column expressions for text, timestamps, sorted arrays and log parsing."""
