"""Operators for preparing language-model training data: scoring, filtering, deduplication, mixing, packing.

Nothing else in the library imports this package.
"""
