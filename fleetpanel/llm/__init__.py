"""Prepare text, web pages and embeddings as training data for language models.

Nothing else in the library depends on this subpackage.
"""
