"""Queries that build the daily panel and its features."""
