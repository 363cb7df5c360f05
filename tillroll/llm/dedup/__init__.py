"""Deduplication operators for the lines, texts and embeddings in a corpus."""
