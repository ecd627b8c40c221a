"""Structured Streaming versions of the trip and weather jobs."""
