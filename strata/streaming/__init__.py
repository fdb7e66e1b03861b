"""Structured Streaming jobs for the layers, their sinks and tables."""
