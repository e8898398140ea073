"""Structured Streaming forms of the repeated jobs."""
