"""Readers and parsers for lines, fixed-width records, lookups, messages, prices,
typed text and vectors, and the tab-separated and per-key sinks."""
