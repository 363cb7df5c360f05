"""Domain-independent Spark helpers for sessions, paths and scratch tables."""
