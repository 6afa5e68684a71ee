"""Structured Streaming jobs that keep stored tables up to date regardless of input order or batch boundaries."""
