"""DataFrame-to-DataFrame building blocks: parse and validate, merge, state, capture, history, versions, DML, ranking."""

from tidemark.operators import capture, dml, envelope, history, merge, ranking, stateful, versions

__all__ = ["capture", "dml", "envelope", "history", "merge", "ranking", "stateful", "versions"]
