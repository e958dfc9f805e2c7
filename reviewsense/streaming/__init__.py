"""Structured Streaming jobs: delivery upserts, running class counts, scoring."""
