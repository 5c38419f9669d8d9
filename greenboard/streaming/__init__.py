"""Structured Streaming jobs: incremental log ingest and alert refresh."""
