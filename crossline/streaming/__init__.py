"""Structured Streaming jobs that ingest files from a folder and update tables incrementally."""
