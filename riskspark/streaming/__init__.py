"""Structured Streaming jobs that read from a landing zone and incrementally update output tables."""
