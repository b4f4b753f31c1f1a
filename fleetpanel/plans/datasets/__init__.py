"""Queries that prepare datasets for modelling."""
