"""Readers and writers for input tables, uploaded CSV files, exports and stored tables."""
