"""Statistical models of conversion, footprint and competitiveness."""
