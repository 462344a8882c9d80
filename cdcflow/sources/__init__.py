"""Readers for change topics, table exports and the search index."""
