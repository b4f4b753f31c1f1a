"""Queries on the calendar models."""
