"""Parse, validate and type change lines.

A change line is one JSON object::

    {"source_metadata": {"change_type": "UPDATE", "seq": 226913601739808768, ...},
     "payload": {"id": 10002438, "name": "...", "price": 5.11, "updated_at": "..."}, ...}

Each line is parsed once (as a VARIANT) and classified in a single projection:
it is either a valid change, typed to the feed's schema, or rejected with the
first reason that applies:

1. ``malformed_json``: not a JSON object (unparsable, truncated, blank, ``null``, an array, a scalar);
2. ``missing_key``: the payload is absent or not an object, or its key is absent or null;
3. ``unknown_op``: the change type is not exactly INSERT, UPDATE or DELETE;
4. ``bad_key``: the key is not a JSON integer or base-10 integer text fitting 64 bits;
5. ``bad_value``: an INSERT or UPDATE field is present, not null and not convertible.

A DELETE is checked on its key only and carries NULL fields. Absent fields are
NULL and fields outside the feed's schema vanish, so an upsert replaces a whole row.
An object with a repeated key keeps the key's last value.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import conversions as C
from tidemark.functions.evaluation import evaluate_once
from tidemark.functions import jsonfields as J
from tidemark.functions import paths as P
from tidemark.schemas import (
    BAD_KEY,
    BAD_VALUE,
    CHANGE_TYPES,
    DELETE,
    DOUBLE,
    INSTANT,
    INTEGER,
    MALFORMED_JSON,
    MISSING_KEY,
    PRODUCTS,
    TEXT,
    TEXT_AS_WRITTEN,
    UNKNOWN_OP,
    Feed,
)

_V = "__v"

# Where some captures put the change type instead of in the source metadata.
MISPLACED_TYPE = "$._metadata_change_type"


def _x(name: str) -> str:
    return f"__{name}_x"


def _t(name: str) -> str:
    return f"__{name}_t"


def feed_lines(lines: DataFrame, feed: Feed = PRODUCTS) -> DataFrame:
    """The lines of the feed's staged change files (``.jsonl`` under the marker, in its folder)."""
    path = F.col("file_path")
    return lines.filter(
        P.is_staged_change_file(path, feed.marker, feed.suffix) & P.in_folder(path, feed.folder)
    )


def _paths(feed: Feed, misplaced: bool = False) -> dict[str, str]:
    paths = {
        "change_type": "$.source_metadata.change_type",
        **({"misplaced_type": MISPLACED_TYPE} if misplaced else {}),
        "seq": "$.source_metadata.seq",
        feed.key: f"$.payload.{feed.key}",
    }
    for name in feed.field_names:
        paths[name] = f"$.payload.{name}"
    return paths


def envelope(
    lines: DataFrame, feed: Feed = PRODUCTS, misplaced: bool = False, texts: dict[str, str] | None = None
) -> DataFrame:
    """Lines with their JSON parsed once: ``__is_object`` plus each envelope field and its JSON type.

    ``texts`` names further fields by JSON path. Keeps every input column. Field ``f`` appears as ``__f_x`` (VARIANT: SQL NULL when
    absent, a variant null for JSON null) and ``__f_t`` (its JSON type name).
    """
    parsed = J.last_name_wins(lines).withColumn(_V, J.parse_object(F.col("line")))
    paths = _paths(feed, misplaced) | (texts or {})
    with_fields = parsed.select(
        *lines.columns,
        F.col(_V).isNotNull().alias("__is_object"),
        *[J.get(F.col(_V), path).alias(_x(name)) for name, path in paths.items()],
    )
    return evaluate_once(
        with_fields.select("*", *[J.json_type(F.col(_x(name))).alias(_t(name)) for name in paths])
    )


def _field(name: str) -> tuple[Column, Column]:
    return F.col(_x(name)), F.col(_t(name))


def _written(name: str) -> Column:
    """A payload field as text, numbers as the line has them."""
    return J.as_written(F.col("line"), name, *_field(name))


def _typed(name: str, kind: str) -> Column:
    x, t = _field(name)
    if kind == TEXT_AS_WRITTEN:
        return _written(name)
    if kind == TEXT:
        return J.as_string(x, t)
    if kind == DOUBLE:
        return C.json_to_double(x, t)
    if kind == INSTANT:
        return C.json_to_instant(x, t)
    if kind == INTEGER:
        return J.as_integer(x, t)
    raise ValueError(f"unknown field kind {kind!r}")


def classify(
    lines: DataFrame, feed: Feed = PRODUCTS, lenient: bool = False, texts: dict[str, str] | None = None
) -> DataFrame:
    """Every line with ``reject_reason`` (NULL when valid) and its typed change columns.

    Columns: the input columns, ``seq``, ``op``, the key, the feed's fields and ``reject_reason``.
    With ``lenient``, a change type may be written in any case of the letters A to Z, and one
    that is missing from its place is taken from :data:`MISPLACED_TYPE`. ``texts`` adds columns, each
    the JSON string at a path such as ``$.read_method``, or NULL if there is none.
    """
    env = envelope(lines, feed, lenient, texts)
    key_x, key_t = _field(feed.key)
    ct_x, ct_t = _field("change_type")
    seq_x, seq_t = _field("seq")
    op = J.as_text(ct_x, ct_t)
    if lenient:
        anywhere = F.coalesce(op, J.as_text(*_field("misplaced_type")))
        op = F.translate(anywhere, string.ascii_lowercase, string.ascii_uppercase)
    key = J.as_integer(key_x, key_t)
    values = {name: _typed(name, kind) for name, kind in feed.fields}
    typed = env.select(
        *lines.columns,
        "__is_object",
        F.when(J.is_integer_type(seq_t), F.try_variant_get(seq_x, "$", "bigint")).alias("seq"),
        op.alias("op"),
        key.alias(feed.key),
        *[values[name].alias(name) for name in values],
        *[J.is_present(F.col(_x(name))).alias(f"__{name}_present") for name in values],
        J.is_present(key_x).alias("__key_present"),
        *[J.as_string(*_field(name)).alias(name) for name in texts or ()],
    )
    bad_value = F.lit(False)
    for name in feed.field_names:
        bad_value = bad_value | (F.col(f"__{name}_present") & F.col(name).isNull())
    op_c = F.col("op")
    reason = (
        F.when(~F.col("__is_object"), F.lit(MALFORMED_JSON))
        .when(~F.col("__key_present"), F.lit(MISSING_KEY))
        .when(op_c.isNull() | ~op_c.isin(*CHANGE_TYPES), F.lit(UNKNOWN_OP))
        .when(F.col(feed.key).isNull(), F.lit(BAD_KEY))
        .when((op_c != DELETE) & bad_value, F.lit(BAD_VALUE))
    )
    is_delete = op_c == DELETE
    return evaluate_once(
        typed.select(
            *lines.columns,
            "seq",
            "op",
            feed.key,
            *[F.when(~is_delete, F.col(name)).alias(name) for name in feed.field_names],
            reason.alias("reject_reason"),
            *(texts or ()),
        )
    )


def keep_rejected_text(classified: DataFrame) -> DataFrame:
    """``classified`` with the raw ``line`` kept only on rejected rows.

    Valid rows are fully described by their typed columns; dropping their text
    before a classification is stored or cached keeps it small next to the input.
    """
    return classified.withColumn("line", F.when(F.col("reject_reason").isNotNull(), F.col("line")))


def valid_changes(classified: DataFrame, feed: Feed = PRODUCTS) -> DataFrame:
    """Valid rows of :func:`classify`: ``file_path, line_no, seq, op, <key>, <fields>``.

    A valid row always has its key; saying so lets later joins on the key share plans.
    """
    valid = F.col("reject_reason").isNull() & F.col(feed.key).isNotNull()
    return classified.filter(valid).select(
        "file_path", "line_no", "seq", "op", *feed.target_columns
    )


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Rejected rows of :func:`classify`: ``file_path, line_no, line, reject_reason``."""
    return classified.filter(F.col("reject_reason").isNotNull()).select(
        "file_path", "line_no", "line", "reject_reason"
    )


def parse_changes(lines: DataFrame, feed: Feed = PRODUCTS) -> DataFrame:
    """Typed valid changes of the feed's lines (other folders and files are skipped)."""
    return valid_changes(classify(feed_lines(lines, feed), feed), feed)


def reject_changes(lines: DataFrame, feed: Feed = PRODUCTS) -> DataFrame:
    """The feed's lines that fail validation, with the first reason that applies."""
    return rejected_lines(classify(feed_lines(lines, feed), feed))


def extract_fields(lines: DataFrame, feed: Feed = PRODUCTS) -> DataFrame:
    """Envelope fields of each JSON-object line as text, with NULL defaults; no type checks.

    Columns: ``file_path, line_no, change_type, seq`` and ``<field>_raw`` for the key
    and each payload field. ``seq`` is kept only when it is a JSON integer.
    """
    env = envelope(feed_lines(lines, feed), feed)
    ct_x, ct_t = _field("change_type")
    seq_x, seq_t = _field("seq")
    raws = [feed.key, *feed.field_names]
    return env.filter(F.col("__is_object")).select(
        "file_path",
        "line_no",
        J.as_text(ct_x, ct_t).alias("change_type"),
        F.when(J.is_integer_type(seq_t), F.try_variant_get(seq_x, "$", "bigint")).alias("seq"),
        *[_written(name).alias(f"{name}_raw") for name in raws],
    )


def keyed_lines(lines: DataFrame, feed: Feed = PRODUCTS, literal: bool = False) -> DataFrame:
    """Lines whose change carries a key (present, not JSON null), whatever its type or change type.

    With ``literal``, keys written as the JSON number 0 are also dropped, as a job that
    tests the key for truth does; the text ``"0"`` stays.
    Columns: ``file_path, line_no, <key>_raw``.
    """
    env = envelope(feed_lines(lines, feed), feed)
    x, t = _field(feed.key)
    keep = F.col("__is_object") & J.is_present(x)
    if literal:
        zero_number = J.is_number_type(t) & (F.try_variant_get(x, "$", "double") == 0)
        keep = keep & ~zero_number
    return env.filter(keep).select("file_path", "line_no", _written(feed.key).alias(f"{feed.key}_raw"))


def converted_field(lines: DataFrame, name: str, feed: Feed = PRODUCTS) -> DataFrame:
    """One payload field of every JSON-object line where it is present (JSON null included).

    Columns: ``file_path, line_no, <name>_raw`` (NULL for JSON null) and ``<name>``,
    converted by the field's kind, NULL when not convertible.
    """
    kinds = dict(feed.fields)
    env = envelope(feed_lines(lines, feed), feed)
    x, t = _field(name)
    return env.filter(F.col("__is_object") & x.isNotNull()).select(
        "file_path",
        "line_no",
        _written(name).alias(f"{name}_raw"),
        _typed(name, kinds[name]).alias(name),
    )


def route(changes: DataFrame, key: str = "id") -> DataFrame:
    """Each valid change with its path: ``delete`` for DELETE, ``upsert`` for INSERT and UPDATE.

    Every change, upsert or delete, also queues its key for removal from the target.
    """
    return changes.select(
        "file_path",
        "line_no",
        key,
        "op",
        F.when(F.col("op") == DELETE, F.lit("delete")).otherwise(F.lit("upsert")).alias("route"),
        F.lit(True).alias("queues_key"),
    )


def conform(changes: DataFrame, feed: Feed = PRODUCTS) -> DataFrame:
    """Upsert changes projected onto the target schema: ``file_path, line_no, <target columns>``."""
    return changes.filter(F.col("op") != DELETE).select(
        "file_path",
        "line_no",
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in feed.target_schema.fields],
    )


def reject_counts(rejected: DataFrame) -> DataFrame:
    """Rejected lines per file and reason: ``file_path, reject_reason, n_lines``."""
    return rejected.groupBy("file_path", "reject_reason").agg(F.count(F.lit(1)).alias("n_lines"))


def source_tables(lines: DataFrame, marker: str) -> DataFrame:
    """Each staged line with the captured table whose folder holds it, read from the path only."""
    folder = P.table_folder(F.col("file_path"), marker)
    return lines.filter(F.col("file_path").contains(marker)).select(
        "file_path", "line_no", folder.alias("source_table")
    )
