"""Structured Streaming jobs that keep keyed tables current from streams of deliveries."""
