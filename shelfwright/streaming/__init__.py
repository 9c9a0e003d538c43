"""Structured Streaming jobs that process incoming feed rows, files and shop requests."""
