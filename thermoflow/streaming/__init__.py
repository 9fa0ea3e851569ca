"""Structured Streaming jobs: parsing, upserting and replaying telemetry in micro-batches."""
