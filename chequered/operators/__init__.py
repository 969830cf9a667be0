"""Reusable DataFrame -> DataFrame operators with no racing column names."""
