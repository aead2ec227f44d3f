"""Corpus preparation for language-model training: deduplication, filtering, scanning, packing and archiving."""
