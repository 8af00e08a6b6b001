"""Corpus preprocessing for language model training: extraction, filtering, deduplication, scoring and tokenization.

Operators read only the columns listed in their docstrings, so other columns may have any name.
"""
