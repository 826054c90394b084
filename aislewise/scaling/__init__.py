"""Join and row-numbering utilities for large tables and skewed keys."""
