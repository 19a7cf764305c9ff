"""Structured Streaming jobs that ingest files as they arrive and resume after a restart."""
