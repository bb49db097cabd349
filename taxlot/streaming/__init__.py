"""Structured Streaming jobs over the ledger extract and the lookup log."""
