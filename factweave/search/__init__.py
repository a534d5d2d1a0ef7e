"""Substring and English full-text search for a single query or a table of queries."""
