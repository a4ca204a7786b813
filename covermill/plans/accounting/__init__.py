"""Premium accounting: the ledger, the reinsurer statement and their controls."""
