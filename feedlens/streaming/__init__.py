"""Structured Streaming jobs for the feed. Each can be stopped and resumed without losing or duplicating rows."""
