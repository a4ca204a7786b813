"""Claims: monthly accounts, late reporting and fraud review."""
