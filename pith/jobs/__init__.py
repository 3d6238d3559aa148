"""Batch jobs that combine operators with input loading, validation and persisted outputs."""
