"""Deterministic row and load ids. They depend only on the data, so they are stable across reruns and task retries."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.times import JSON_TIMESTAMP_OPTIONS, iso_timestamp_sql


def content_hash(*columns: Column | str) -> Column:
    """Return the SHA-256 of the columns. Null differs from an empty string, and timestamps keep microsecond precision."""
    return F.sha2(F.to_json(F.struct(*columns), JSON_TIMESTAMP_OPTIONS), 256)


def load_id(load_ts: str = "load_ts") -> Column:
    """A load's time as sortable text, such as ``20250713T020000Z``."""
    return F.translate(F.expr(iso_timestamp_sql(load_ts)), "-:", "")
