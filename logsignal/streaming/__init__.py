"""Structured Streaming jobs that keep results current as raw lines and events arrive."""
