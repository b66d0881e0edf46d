"""Structured Streaming forms of the landing intake."""
