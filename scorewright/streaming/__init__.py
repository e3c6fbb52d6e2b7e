"""Incremental features over arriving files (Structured Streaming)."""
