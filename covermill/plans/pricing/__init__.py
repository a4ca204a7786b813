"""Bulk pricing of prepared requests."""
