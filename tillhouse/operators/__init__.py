"""Reusable DataFrame transformations: deduplication, the fact table, summaries, joins and ranks."""
