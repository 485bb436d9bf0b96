"""Structured Streaming jobs: landing files and committed loads as streams."""
