"""Structured Streaming jobs: monthly refresh, search serving, provider answers to cache."""
