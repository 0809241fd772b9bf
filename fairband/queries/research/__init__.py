"""Queries that analyze signals and fit models."""
