"""Column expressions, plus Arrow helpers for operations that have no Spark built-in."""
