"""Structured Streaming jobs: producers, consumers and incrementally maintained tables."""
