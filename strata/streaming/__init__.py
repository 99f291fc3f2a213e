"""Structured Streaming jobs: bronze append, deduplication, hourly totals, client upserts."""
