"""Reports on the quote-to-policy conversion funnel."""
