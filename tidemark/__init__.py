"""tidemark: keep an analytical mirror of a changing table in step with its change log.

Row changes captured from an operational database arrive as JSON Lines files.
tidemark reads them in batch or with Structured Streaming, validates and types
them, keeps the newest change per key and applies them copy-on-write to a
versioned target, using only DataFrame and SQL operations.

Subpackages:

- ``functions``: column expressions (JSON field access, conversions, paths).
- ``sources``: readers for change lines, staged files and bucket notifications.
- ``operators``: DataFrame-to-DataFrame building blocks (parse, merge, capture).
- ``sinks``: versioned snapshot store, catalog tables, partitioned targets, change-log writer.
- ``streaming``: micro-batch apply jobs built on ``foreachBatch``.
- ``plans``: complete jobs over a directory of tables, one function per job.
"""

__all__ = ["functions", "sources", "operators", "sinks", "streaming", "plans"]
