"""Continuous import of line extracts with Structured Streaming."""
