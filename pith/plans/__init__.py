"""Shared query plan helpers: lineage truncation, size-aware joins and task size limits."""
