"""Queries that load, parse and validate the raw feeds."""
