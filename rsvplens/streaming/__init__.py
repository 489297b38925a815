"""Structured Streaming jobs: archiver, scorer and online learner."""
