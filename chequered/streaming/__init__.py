"""Structured Streaming jobs over the lap-time and results feeds."""
