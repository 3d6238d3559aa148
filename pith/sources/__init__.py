"""Readers and writers for CSV files, Parquet inputs and versioned tables."""
