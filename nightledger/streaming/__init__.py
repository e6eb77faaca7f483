"""Structured Streaming jobs fed by the stream of order header rows."""
