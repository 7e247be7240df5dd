"""Table-level operators that work on any keyed change log or table."""
