"""Queries for the valuation pipeline, from earnings to the price report."""
