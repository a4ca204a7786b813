"""Competitor price benchmarking using comparison site data."""
