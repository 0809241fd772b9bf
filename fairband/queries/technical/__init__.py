"""Queries for the technical analysis pipeline, from adjusted bars to ranked signals."""
