"""Column expressions for text, dates, object keys, ordinals and HTML."""
