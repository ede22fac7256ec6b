"""Readers of tables, feeds and downloads, and the store the loader writes."""
