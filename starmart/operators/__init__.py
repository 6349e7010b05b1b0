"""Reusable DataFrame operators: cleansing, versioning, keys, joins, quality checks, linked groups and merges."""
