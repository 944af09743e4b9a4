"""Column expressions over object paths and URIs of staged change files."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.schemas import CHANGE_SUFFIX, STAGING_MARKER, URI_SCHEME


def is_staged_change_file(
    path: Column, marker: str = STAGING_MARKER, suffix: str = CHANGE_SUFFIX
) -> Column:
    """True for names ending with ``suffix`` that contain ``marker`` (both case-sensitive)."""
    return path.endswith(suffix) & path.contains(marker)


def in_folder(path: Column, folder: str) -> Column:
    return path.contains(folder)


def object_uri(bucket: Column, name: Column, scheme: str = URI_SCHEME) -> Column:
    """``<scheme><bucket>/<name>`` exactly as given; NULL if either part is NULL."""
    return F.concat(F.lit(scheme), bucket, F.lit("/"), name)


def table_folder(path: Column, marker: str = STAGING_MARKER) -> Column:
    """The path segment right after the last ``marker``; NULL when the marker is absent."""
    segment = F.regexp_extract(path, ".*" + re.escape(marker) + "([^/]*)", 1)
    return F.when(path.contains(marker), segment)


def staging_day(path: Column, folder: str) -> Column:
    """The DATE of the ``yyyy/MM/dd`` folders that follow ``folder`` in a staged path."""
    ymd = F.regexp_extract(path, re.escape(folder) + r"([0-9]{4}/[0-9]{2}/[0-9]{2})/", 1)
    return F.try_to_date(F.nullif(ymd, F.lit("")), "yyyy/MM/dd")


def folder_to_day(path: Column, folder: str) -> Column:
    """The path part from the table folder name to the day, such as ``public_products/2026/03/30``."""
    name = folder.strip("/")
    return F.regexp_extract(path, "(" + re.escape(name) + r"/[0-9]{4}/[0-9]{2}/[0-9]{2})/", 1)
