"""Queries on current and recommended vehicle allocations."""
