"""Operators that turn raw text, pages and embeddings into model training data.

Each module holds one operator with a general interface; ``jobs`` applies them to the
tables ``documents``, ``embeddings`` and ``pages``.
"""
