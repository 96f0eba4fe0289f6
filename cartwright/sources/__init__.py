"""Readers and writers: raw extracts, curated folders, star-schema tables and lake layout."""
