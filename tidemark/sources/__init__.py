"""Readers: raw tables, bucket notifications, and staged change files in batch or as a stream."""

from tidemark.sources import notifications, staging, tables

__all__ = ["notifications", "staging", "tables"]
