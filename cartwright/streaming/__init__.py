"""Structured Streaming jobs over arriving raw events and orders."""
