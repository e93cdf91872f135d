"""Structured Streaming jobs: checkpointed state per key, idempotent sinks."""
