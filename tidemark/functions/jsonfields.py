"""Column expressions for reading JSON documents whose shape is not trusted.

A line is parsed once into a VARIANT value. Unlike ``from_json`` with a fixed
schema, a VARIANT keeps each value's JSON type, so a key written as ``10`` and
one written as ``"10"`` can be told apart, and a line that is not valid JSON
becomes NULL instead of failing the job. Everything stays inside the JVM.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# schema_of_variant names of JSON integers that fit 64 bits.
INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
# schema_of_variant names of other JSON numbers.
FRACTIONAL_PREFIXES = ("DECIMAL", "DOUBLE", "FLOAT")

# Base-10 integer text: optional minus, digits.
INTEGER_TEXT = r"^-?[0-9]+\z"
# Numeric text: optional sign, digits, optional fraction and exponent, no spaces.
NUMERIC_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

_END = "end of line"


def parse_object(text: Column) -> Column:
    """VARIANT of ``text`` when it is exactly one JSON object, else NULL.

    ``try_parse_json`` stops after the first complete value. The text is therefore
    parsed as the first of two elements of an array: only if nothing but the object
    stands before the second does that one come out in its place.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))
    # The parsed pair is named by a lambda: used twice as an expression, it would be parsed twice.
    first = F.transform(
        F.array(pair), lambda p: F.when(F.try_variant_get(p, "$[1]", "string") == _END, F.variant_get(p, "$[0]", "variant"))
    )
    return F.when(text.rlike(r"^\s*\{") & text.rlike(r"\}\s*\z"), F.get(first, F.lit(0)))


def last_name_wins(df: DataFrame) -> DataFrame:
    """``df``, in a session that reads a JSON object with a repeated name by the name's last value.

    Without that setting Spark takes such an object for broken. It applies when a query is
    planned, so whatever parses JSON passes its input through here.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return df


def get(v: Column, path: str) -> Column:
    """The VARIANT at a JSON path: SQL NULL when absent, a variant null for JSON null."""
    return F.variant_get(v, path, "variant")


def json_type(x: Column) -> Column:
    """The JSON type name of a VARIANT (``BIGINT``, ``STRING``, ``DECIMAL(4,2)``, ``VOID``...)."""
    return F.schema_of_variant(x)


def is_present(x: Column) -> Column:
    """True when the field exists and is not JSON null."""
    return x.isNotNull() & ~F.is_variant_null(x)


def is_integer_type(t: Column) -> Column:
    return t.isin(*INTEGER_TYPES)


def is_number_type(t: Column) -> Column:
    cond = is_integer_type(t)
    for prefix in FRACTIONAL_PREFIXES:
        cond = cond | t.startswith(prefix)
    return cond


def _is_fractional_type(t: Column) -> Column:
    cond = F.lit(False)
    for prefix in FRACTIONAL_PREFIXES:
        cond = cond | t.startswith(prefix)
    return cond


def as_text(x: Column, t: Column) -> Column:
    """A JSON value rendered as text: a string's unescaped value, an integer's digits.

    Other numbers print the shortest text that reads back as the same double
    (``12.0``, ``55.55``); :func:`as_written` keeps their own text. Objects and arrays
    print as JSON. Absent fields and JSON null give NULL.
    """
    fractional = _is_fractional_type(t)
    return (
        F.when(~is_present(x), F.lit(None).cast("string"))
        .when(fractional, F.try_variant_get(x, "$", "double").cast("string"))
        .otherwise(F.try_variant_get(x, "$", "string"))
    )


def as_written(text: Column, name: str, x: Column, t: Column) -> Column:
    """:func:`as_text`, but with numbers exactly as the JSON ``text`` has them (``1.50``, ``1e2``, 20 digits).

    A VARIANT keeps a number's value, not its spelling. The spelling is therefore taken
    from the text, after the field's name, and only where it has the parsed value. A quoted
    name inside a string is escaped, so it never matches. A number whose field name is
    itself written with escapes keeps the form of :func:`as_text`.
    """
    pattern = f'"{re.escape(name)}"' + r"\s*:\s*(-?[0-9][0-9.eE+-]*)"
    value = F.try_variant_get(x, "$", "double")
    same = F.filter(F.regexp_extract_all(text, F.lit(pattern), F.lit(1)), lambda s: s.try_cast("double") == value)
    plain = as_text(x, t)
    return F.when(_is_fractional_type(t), F.coalesce(F.try_element_at(same, F.lit(-1)), plain)).otherwise(plain)


def as_integer(x: Column, t: Column) -> Column:
    """A JSON integer, or base-10 integer text, as BIGINT; NULL for anything else."""
    text = F.try_variant_get(x, "$", "string")
    return (
        F.when(is_integer_type(t), F.try_variant_get(x, "$", "bigint"))
        .when((t == "STRING") & text.rlike(INTEGER_TEXT), text.try_cast("bigint"))
    )


def as_string(x: Column, t: Column) -> Column:
    """A JSON string's value; NULL for any other type."""
    return F.when(t == "STRING", F.try_variant_get(x, "$", "string"))
