"""Readers for Parquet, delimited and plain-text inputs, and job output tables."""
