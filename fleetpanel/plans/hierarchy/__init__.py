"""Queries on the hierarchy of regions, spots and series."""
