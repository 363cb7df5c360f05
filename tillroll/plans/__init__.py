"""Batch jobs, each parameterised by its input and its output paths."""
