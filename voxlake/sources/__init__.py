"""Readers of the landed crawl tables and writers of exported files."""
