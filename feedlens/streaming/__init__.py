"""Structured Streaming jobs over the event log and the enriched store."""
