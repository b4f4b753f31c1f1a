"""Queries on the raw billing lines and the spot list."""
