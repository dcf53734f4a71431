"""Row-level helpers for SQL expressions, literals and strict text parsing, implemented without Python UDFs."""
