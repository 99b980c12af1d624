"""Column expressions: clock arithmetic, payload decoding, geometry and log patterns."""
