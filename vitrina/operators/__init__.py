"""Reusable DataFrame operators: history windows, temporal joins, checks."""
