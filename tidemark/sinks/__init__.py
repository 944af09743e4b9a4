"""Writers: versioned snapshot stores, partitioned target, change-log files, catalog tables."""

from tidemark.sinks import catalog, fs, partitioned, snapshots

__all__ = ["catalog", "fs", "partitioned", "snapshots"]
