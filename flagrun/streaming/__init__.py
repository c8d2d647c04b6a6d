"""Structured Streaming intake of landed matches."""
