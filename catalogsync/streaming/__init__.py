"""Structured Streaming jobs: incremental migration of arriving documents and change-event state."""
