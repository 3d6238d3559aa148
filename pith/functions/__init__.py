"""Column expressions for text parsing, edge orientation and change log events."""
