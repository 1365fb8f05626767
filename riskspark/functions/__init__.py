"""Column expressions: each takes and returns a ``Column`` and starts no job."""
