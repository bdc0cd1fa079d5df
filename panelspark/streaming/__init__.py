"""Structured Streaming jobs that update tables incrementally as student records arrive."""
