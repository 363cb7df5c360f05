"""Models trained on curated order lines."""
