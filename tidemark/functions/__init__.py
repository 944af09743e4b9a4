"""Column expressions used by the operators: JSON access, conversions and path tests."""

from tidemark.functions import conversions, jsonfields, paths

__all__ = ["conversions", "jsonfields", "paths"]
