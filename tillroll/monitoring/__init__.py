"""Monitoring reports on upload-triggered runs, built from the upload log and status polls."""
