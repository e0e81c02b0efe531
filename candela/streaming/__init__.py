"""Structured Streaming jobs: incremental landing of newly arrived feed files."""
