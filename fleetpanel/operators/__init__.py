"""Relational transformations: every function here maps DataFrames to DataFrames."""
