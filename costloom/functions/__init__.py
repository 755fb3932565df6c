"""Column expressions for exact monetary arithmetic, dates, JSON fields, tags and hashes."""
