"""Bucket object notifications: decode, parse, select staged change files, read their lines.

A notification is one delivery of a JSON object description
(``{"kind", "name", "bucket", ...}``) as bytes, plus attributes such as
``eventType``. Deliveries may repeat, arrive out of order, be broken, or announce
objects that are not change files (the mirror's own data files share the bucket).
Broken deliveries parse to NULL and drop out; they never fail the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import conversions as C
from tidemark.functions import jsonfields as J
from tidemark.functions import paths as P
from tidemark.functions.evaluation import evaluate_once
from tidemark.schemas import CHANGE_SUFFIX, STAGING_MARKER, URI_SCHEME
from tidemark.sinks import fs
from tidemark.sources.staging import read_change_files

NOTIFICATION_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.LongType()),
        T.StructField("publish_time", T.TimestampType()),
        T.StructField("data", T.BinaryType()),
        T.StructField(
            "attributes",
            T.StructType(
                [
                    T.StructField("bucketId", T.StringType()),
                    T.StructField("eventType", T.StringType()),
                    T.StructField("objectGeneration", T.StringType()),
                    T.StructField("payloadFormat", T.StringType()),
                ]
            ),
        ),
    ]
)


def raw_messages(notifications: DataFrame) -> DataFrame:
    """Deliveries as they came: ``message_id, publish_time, data, event_type``; nothing parsed."""
    return notifications.select(
        "message_id",
        "publish_time",
        "data",
        F.col("attributes.eventType").alias("event_type"),
    )


def decoded(notifications: DataFrame) -> DataFrame:
    """``message_id, text``: the data bytes as UTF-8 text, NULL where they are not valid UTF-8."""
    return notifications.select("message_id", C.decode_utf8(F.col("data")).alias("text"))


def parsed(notifications: DataFrame) -> DataFrame:
    """Deliveries whose data is a UTF-8 JSON object, with its ``bucket`` and ``name``.

    Columns: ``message_id, publish_time, event_type, bucket, name``; a field that is
    not a JSON string gives NULL. Names are kept exactly as sent.
    """
    v = J.parse_object(C.decode_utf8(F.col("data")))
    with_v = J.last_name_wins(notifications).select(
        "message_id",
        "publish_time",
        F.col("attributes.eventType").alias("event_type"),
        v.alias("__v"),
    )
    fields = []
    for name in ("bucket", "name"):
        x = J.get(F.col("__v"), f"$.{name}")
        fields.append(J.as_string(x, J.json_type(x)).alias(name))
    parsed_rows = evaluate_once(
        with_v.select("message_id", "publish_time", "event_type", F.col("__v").isNotNull().alias("__ok"), *fields)
    )
    return parsed_rows.filter(F.col("__ok")).drop("__ok")


def staged_file_messages(
    messages: DataFrame, marker: str = STAGING_MARKER, suffix: str = CHANGE_SUFFIX
) -> DataFrame:
    """Parsed deliveries that announce staged change files; every event type passes."""
    return messages.filter(P.is_staged_change_file(F.col("name"), marker, suffix))


def with_uri(messages: DataFrame, scheme: str = URI_SCHEME) -> DataFrame:
    """``message_id, uri``: the full object URI, ``<scheme><bucket>/<name>`` without any change."""
    return messages.select("message_id", P.object_uri(F.col("bucket"), F.col("name"), scheme).alias("uri"))


def announced_uris(
    notifications: DataFrame,
    marker: str = STAGING_MARKER,
    suffix: str = CHANGE_SUFFIX,
    folder: str | None = None,
    scheme: str = URI_SCHEME,
) -> DataFrame:
    """Distinct non-NULL URIs of announced staged files (``uri``), optionally in one table's folder."""
    messages = staged_file_messages(parsed(notifications), marker, suffix)
    if folder is not None:
        messages = messages.filter(P.in_folder(F.col("name"), folder))
    return with_uri(messages, scheme).select("uri").filter(F.col("uri").isNotNull()).distinct()


def lines_of(lines: DataFrame, uris: DataFrame) -> DataFrame:
    """The lines of the given files, each file once however often it is listed.

    ``lines`` is any ``file_path, line_no, line`` frame, such as a table of staged
    lines or :func:`tidemark.sources.staging.read_change_files`. A URI with no lines
    contributes nothing. A semi join never multiplies lines by repeated URIs.
    """
    return lines.join(uris, on=lines["file_path"] == uris["uri"], how="left_semi")


def unannounced(objects: DataFrame, uris: DataFrame, folder: str, marker: str = STAGING_MARKER,
                suffix: str = CHANGE_SUFFIX) -> DataFrame:
    """Listed change files of a table that no URI announces: ``path, modification_time, length``."""
    staged = objects.filter(
        P.is_staged_change_file(F.col("path"), marker, suffix) & P.in_folder(F.col("path"), folder)
    )
    return staged.join(uris, on=staged["path"] == uris["uri"], how="left_anti").select(
        "path", "modification_time", "length"
    )


def notification_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Notifications landed as Parquet at ``path``, one file or a folder of any number, as a stream.

    The schema is fixed, so a malformed file cannot change it. Where the deliveries
    come from a message broker instead, any streaming frame with the same columns
    can take this one's place.
    """
    reader = spark.readStream.schema(NOTIFICATION_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # As a pattern, the path may name a single file as well as a folder.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def from_broker(records: DataFrame) -> DataFrame:
    """Broker records, of which only the message bytes in ``value`` are read, with the columns of notifications."""
    known = {"data": F.col("value").cast("binary")}
    return records.select(*[known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in NOTIFICATION_SCHEMA.fields])


def lines_of_batch(lines: DataFrame, batch: DataFrame, folder: str, listed: int = 1_000) -> DataFrame:
    """The lines, kept in a table, of the files that a micro-batch announces.

    Up to ``listed`` files are named in the filter of the scan, which then skips all row groups of
    other files. More files than that are joined.
    """
    uris = announced_uris(batch, folder=folder)
    names = [r["uri"] for r in uris.limit(listed + 1).collect()]
    return lines_of(lines, uris) if len(names) > listed else lines.where(F.col("file_path").isin(names))


def file_reader(
    spark: SparkSession,
    folder: str | None = None,
    marker: str = STAGING_MARKER,
    suffix: str = CHANGE_SUFFIX,
    scheme: str = URI_SCHEME,
):
    """A resolver from a micro-batch of deliveries to the lines of the files they announce.

    The batch's distinct URIs (bounded by the trigger size, one string per file) are
    brought to the driver, files removed since their announcement are skipped, and
    the rest are read in one Spark read. Use it where the announced objects are
    readable through a Hadoop file system; :func:`lines_of` serves when the lines
    are already held in a table.
    """
    def resolve(batch: DataFrame) -> DataFrame:
        uris = announced_uris(batch, marker, suffix, folder, scheme)
        paths = [r["uri"] for r in uris.collect()]
        present = [p for p in paths if fs.exists(spark, p)]
        if not present:
            return spark.createDataFrame([], "file_path string, line_no long, line string")
        return read_change_files(spark, present, suffix)

    return resolve
