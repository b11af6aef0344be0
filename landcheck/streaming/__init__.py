"""Structured Streaming jobs: verdicts and flagged rows maintained as lines arrive."""
