"""Structured Streaming jobs that keep curated state current as raw rows arrive."""
