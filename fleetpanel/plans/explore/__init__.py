"""Exploratory data analysis queries."""
