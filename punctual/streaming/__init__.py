"""Structured Streaming jobs for file events, continuous layer updates and topic monitoring."""
