"""Queries for order generation and risk analysis."""
