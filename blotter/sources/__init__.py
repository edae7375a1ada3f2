"""Readers and writers for input feeds, JSON landing directories and Parquet tables."""
