"""Reusable DataFrame operators: latest copy per key, global rank, credit lookups, components, tables."""
