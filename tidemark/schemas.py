"""Schemas, defaults and names shared by the whole package."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Change types a capture stream emits; anything else is rejected.
INSERT = "INSERT"
UPDATE = "UPDATE"
DELETE = "DELETE"
CHANGE_TYPES = (INSERT, UPDATE, DELETE)

# Reject reasons, in the order in which they are tested (the first that applies wins).
MALFORMED_JSON = "malformed_json"
MISSING_KEY = "missing_key"
UNKNOWN_OP = "unknown_op"
BAD_KEY = "bad_key"
BAD_VALUE = "bad_value"
REJECT_REASONS = (MALFORMED_JSON, MISSING_KEY, UNKNOWN_OP, BAD_KEY, BAD_VALUE)

# Where the capture service stages its files, and how object URIs are spelled.
STAGING_MARKER = "/cdc-staging/"
CHANGE_SUFFIX = ".jsonl"
URI_SCHEME = "gs://"

TARGET_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)
TARGET_COLUMNS = [f.name for f in TARGET_SCHEMA.fields]

# Raw change lines: one row per line of a staged file.
LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# Field kinds understood by the envelope parser.
TEXT_AS_WRITTEN = "text_as_written"  # any JSON value, kept as its text (never rejected)
TEXT = "text"  # a JSON string
DOUBLE = "double"  # a JSON number or numeric text
INSTANT = "instant"  # ISO-8601 text, read as a UTC instant
INTEGER = "integer"  # a JSON integer or base-10 integer text that fits 64 bits

_SPARK_TYPES = {
    TEXT_AS_WRITTEN: T.StringType(),
    TEXT: T.StringType(),
    DOUBLE: T.DoubleType(),
    INSTANT: T.TimestampType(),
    INTEGER: T.LongType(),
}


@dataclass(frozen=True)
class Feed:
    """One captured source table: where its files are staged and how its payload is typed.

    ``folder`` is the path segment that holds the table's files under the staging
    marker; ``key`` is the payload field that identifies a row (always an integer);
    ``fields`` lists the other payload fields with their kind, in target order.
    """

    folder: str = "/public_products/"
    key: str = "id"
    fields: tuple[tuple[str, str], ...] = (
        ("name", TEXT_AS_WRITTEN),
        ("price", DOUBLE),
        ("updated_at", INSTANT),
    )
    marker: str = STAGING_MARKER
    suffix: str = CHANGE_SUFFIX

    @property
    def field_names(self) -> list[str]:
        return [name for name, _ in self.fields]

    @property
    def target_columns(self) -> list[str]:
        return [self.key, *self.field_names]

    @property
    def target_schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(self.key, T.LongType())]
            + [T.StructField(name, _SPARK_TYPES[kind]) for name, kind in self.fields]
        )


PRODUCTS = Feed()

CATEGORIES = Feed(
    folder="/public_categories/",
    key="id",
    fields=(("label", TEXT), ("parent_id", INTEGER)),
)
