"""Operators that prepare text for training language models: deduplication, filtering, scoring, masking and packing.

Nothing else in the library imports this package.
"""
