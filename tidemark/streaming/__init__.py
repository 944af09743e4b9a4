"""Structured Streaming jobs that keep a versioned mirror in step, one commit per micro-batch."""

__all__ = []
