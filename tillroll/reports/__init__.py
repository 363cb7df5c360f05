"""Reports over curated order lines: the validation report and the dashboard datasets."""
