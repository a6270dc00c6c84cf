"""Structured Streaming jobs: landing, cleaning, de-duplication and merges."""
