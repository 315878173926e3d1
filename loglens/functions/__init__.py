"""Column-level helpers and the fixed patterns, signatures and lookups."""
