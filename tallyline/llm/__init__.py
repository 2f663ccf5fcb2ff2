"""Operators that prepare text, conversations and embeddings for training language models.

Nothing else in the library imports this package. See `README.md` in this directory for an overview.
"""
