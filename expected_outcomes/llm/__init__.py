"""Operators for preparing text corpora: dedup, mixing, tokens, archives, search."""
