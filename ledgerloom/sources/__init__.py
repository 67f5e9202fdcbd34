"""Table schemas, loading and decoding of raw request bodies."""
