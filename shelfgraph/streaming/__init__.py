"""Structured Streaming consumers that incrementally update persisted tables."""
