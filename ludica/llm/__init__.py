"""Operators for preparing language-model training data: scoring, encoding, de-duplication, packing."""
