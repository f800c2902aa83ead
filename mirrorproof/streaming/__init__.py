"""Structured Streaming jobs that incrementally update persisted result tables."""
