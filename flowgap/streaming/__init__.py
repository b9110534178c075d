"""Structured Streaming jobs: decode captures as they arrive, keep summaries current."""
