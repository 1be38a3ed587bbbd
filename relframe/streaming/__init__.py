"""Structured Streaming jobs: aggregates over arriving order lines and comments, and
the live post save feed, each resumable from its checkpoint."""
