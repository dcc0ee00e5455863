"""Operators that prepare text, embeddings and URLs as training data for language models.

Nothing else in the library imports this subpackage.
"""
