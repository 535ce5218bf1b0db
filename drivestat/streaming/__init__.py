"""Arrival-driven ingest and daily counts with Structured Streaming."""
