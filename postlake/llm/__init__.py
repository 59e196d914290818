"""Operators that prepare text, web pages, vectors and conversations for training language models.

Nothing else in the library depends on this package.
"""
