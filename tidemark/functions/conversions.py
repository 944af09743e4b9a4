"""Typed conversions of text and binary columns, all as built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import jsonfields as J

# ISO-8601 date-time: yyyy-MM-dd, 'T' or a space, HH:mm:ss, up to 6 fraction
# digits, then 'Z', +HH:MM / -HH:MM, or nothing (read as UTC).
ISO_INSTANT = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}"
    r"(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?\z"
)
# The same with a required zone and up to 9 fraction digits, as capture metadata writes it.
ISO_INSTANT_WITH_ZONE = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}"
    r"(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})\z"
)
_HAS_ZONE = r"(Z|[+-][0-9]{2}:[0-9]{2})\z"


def iso_to_instant(text: Column, pattern: str = ISO_INSTANT) -> Column:
    """ISO-8601 text to a TIMESTAMP instant; NULL unless it names a real time.

    Text without an offset is read as UTC whatever the session time zone is.
    """
    zoned = F.when(text.rlike(_HAS_ZONE), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(pattern), zoned.try_cast("timestamp"))


def numeric_text_to_double(text: Column) -> Column:
    """Numeric text (sign, digits, fraction, exponent; no spaces) to DOUBLE, else NULL."""
    return F.when(text.rlike(J.NUMERIC_TEXT), text.try_cast("double"))


def json_to_double(x: Column, t: Column) -> Column:
    """A JSON number, or numeric text, as DOUBLE; NULL for anything else."""
    return F.when(J.is_number_type(t), F.try_variant_get(x, "$", "double")).when(
        t == "STRING", numeric_text_to_double(F.try_variant_get(x, "$", "string"))
    )


def json_to_instant(x: Column, t: Column) -> Column:
    """ISO-8601 JSON text as a TIMESTAMP instant; NULL for anything else."""
    return F.when(t == "STRING", iso_to_instant(F.try_variant_get(x, "$", "string")))


def range_number(key: Column, width: int) -> Column:
    """Number of the key range of ``width`` keys that an integer key lies in, rounded down, in exact integer arithmetic."""
    width = F.lit(width).cast("long")
    return F.call_function("div", key, width) - F.when(key % width < 0, 1).otherwise(0)


def decode_utf8(data: Column) -> Column:
    """Bytes to text; NULL when the bytes are not valid UTF-8 (no replacement characters)."""
    return F.try_validate_utf8(data.cast("string"))


def wall_clock_as_utc(spark: SparkSession, ts_ntz: Column) -> Column:
    """A TIMESTAMP_NTZ wall-clock reading, taken as UTC, as a TIMESTAMP instant.

    Independent of the session time zone: the reading is first moved to the
    session zone's wall clock, which the cast then reads back as the same instant.
    """
    zone = spark.conf.get("spark.sql.session.timeZone")
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), ts_ntz).cast("timestamp")
