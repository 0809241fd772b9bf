"""Readers that parse and deduplicate the raw feeds into typed, current records."""
