"""Tests for the fairband library."""
