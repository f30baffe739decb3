"""Operators that prepare a text corpus and its embeddings for training language models.

They build on the library's general helpers. Nothing else in the library depends on them.
"""
