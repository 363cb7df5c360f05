"""Streaming jobs that each watch a directory and incrementally update a stored table."""
