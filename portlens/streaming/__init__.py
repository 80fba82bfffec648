"""Structured Streaming jobs over arriving profile and export deliveries."""
