"""Queries on the interpretable per-series forecaster."""
