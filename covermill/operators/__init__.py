"""DataFrame transformations that take no file paths and never read the system clock."""
