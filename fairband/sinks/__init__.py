"""Parquet output tables written by the jobs."""
