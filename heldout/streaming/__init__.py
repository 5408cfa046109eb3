"""Structured Streaming jobs over corpus lines that keep arriving."""
