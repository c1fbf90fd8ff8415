"""Structured Streaming jobs over arriving message files: ingest, routing,
running mention counts and a running frequency sketch."""
