"""Document-level filters for language, toxicity, quality and benchmark contamination."""
