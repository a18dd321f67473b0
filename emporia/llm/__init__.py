"""Preparation of language-model training data: extraction, deduplication, filtering and packing."""
