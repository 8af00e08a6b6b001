"""Structured Streaming jobs over payment events. Every transformation also works on a batch DataFrame."""
