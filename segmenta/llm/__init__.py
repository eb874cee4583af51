"""Preparation of text corpora for training: deduplication, filters, archives, packing."""
