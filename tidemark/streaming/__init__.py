"""Structured Streaming jobs over arriving increments."""
