"""Structured Streaming jobs: bronze logs, silver upserts and live aggregates."""
