"""Operators for preparing text corpora: deduplication, filtering, scanning, tokens and packing."""
