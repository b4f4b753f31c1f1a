"""Streaming queries over the landed input files."""
