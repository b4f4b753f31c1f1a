"""Queries on weather observations and their raw API responses."""
