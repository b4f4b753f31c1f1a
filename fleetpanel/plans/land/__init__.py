"""Queries on parcels, land prices and population."""
