"""Jobs and queries for quote data: base tables, extracts, underwriting rules and prospects."""
