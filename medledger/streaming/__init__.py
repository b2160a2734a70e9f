"""Structured Streaming jobs that keep silver history and latest versions current."""
