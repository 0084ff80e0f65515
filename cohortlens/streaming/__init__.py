"""Structured Streaming jobs over the attendance and assessment feeds."""
