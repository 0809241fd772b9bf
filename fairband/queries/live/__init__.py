"""Queries that run a streaming job over the raw feed files and return its output table."""
