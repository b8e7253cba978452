"""Structured Streaming jobs over the historian export: ingest, latest state, hourly stats, upserts."""
