"""Preparation of training text: counting, deduplication, filtering, redaction and encoding at scale."""
