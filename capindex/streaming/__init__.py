"""Structured Streaming jobs: the feed upsert and the incremental daily refresh."""
