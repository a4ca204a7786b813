"""Row-level and aggregate column expressions, plus executor-side NumPy helpers."""
