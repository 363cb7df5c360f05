"""Data quality audits of the uploads and of the effects of cleaning and clipping."""
