"""Readers and writers for input tables, CSV files, run logs, reports and versioned tables."""
