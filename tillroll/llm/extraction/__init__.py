"""Operator for extracting text from web pages."""
