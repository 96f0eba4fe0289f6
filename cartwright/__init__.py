"""Curation, loading, checking and reporting for an online shop's data, on Apache Spark."""
