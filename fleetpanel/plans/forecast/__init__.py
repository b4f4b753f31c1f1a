"""Queries on the main quantile forecaster."""
