"""Table operators: deduplication, fitting rows to a table schema, ordered scans."""
