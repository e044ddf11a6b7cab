"""Structured Streaming variants of the ledger and landing loads."""
