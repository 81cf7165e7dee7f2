"""Readers and writers for tables, CSV files, JSON requests and training artifacts."""
