"""Preparing training data for language models: search, filtering, deduplication, packing and archives."""
