"""Queries that compare baselines, features and hyperparameters."""
