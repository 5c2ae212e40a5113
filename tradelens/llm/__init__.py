"""Operators for preparing text corpora: tokens, duplicates, quality, sharding, mixing, search."""
