"""Timestamp parsing, formatting and UTC date helpers."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
MICROS_PER_HOUR = 3_600_000_000
END_OF_TIME_MICROS = 2**63 - 1

# Date, "T", time with optional seconds and fraction, then "Z" or an offset. Valid as a Java and a Python regex.
INSTANT_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d(?::\d\d(?:\.\d+)?)?(?:Z|[+-](?:0\d|1[0-7])(?::?[0-5]\d)?)"
JSON_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

_SEVERITY_BITS = 2


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 instant as a timestamp. Anything else returns null, including dates and times with no zone."""
    seconds_pos = len("2025-07-15T08:00") + 1
    lacks_seconds = F.substring(text, seconds_pos, 1) != ":"
    normalized = F.when(
        lacks_seconds, F.overlay(text, F.lit(":00"), seconds_pos, 0)
    ).otherwise(text)
    return F.when(
        text.rlike(rf"\A{INSTANT_PATTERN}\z"), normalized.try_cast("timestamp")
    )


def timestamp_literal(micros: int | None) -> Column:
    return F.timestamp_micros(F.lit(micros).cast("long"))


def micros_to_datetime(micros: int) -> datetime:
    return start_of_year(1970) + timedelta(microseconds=micros)


def utc_date(instant: Column | str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(date: Column | str) -> Column:
    return F.timestamp_seconds(F.unix_date(date).cast("long") * SECONDS_PER_DAY)


def hours_between(start: str, end: str) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_HOUR


def start_of_year(year: int) -> datetime:
    return datetime(year, 1, 1, tzinfo=UTC)


def iso_timestamp_sql(column: str) -> str:
    """Return SQL that formats a timestamp as ISO 8601 in UTC, omitting fractional seconds when they are zero."""
    formatted = f"to_csv(struct({column}), map('timeZone', 'UTC', 'timestampFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSSX'))"
    return f"CASE WHEN {column} IS NOT NULL THEN replace(replace({formatted}, ' ', 'T'), '.000000') END"


def pack_verdict(instant: Column | str, severity: Column) -> Column:
    """Pack a timestamp and a severity from 0 to 3 into one long that sorts by time and then severity.

    Its ``max`` is the highest severity at the latest timestamp. Unlike ``max`` of a struct, it runs as a hash
    aggregate, which avoids sorting the samples.
    """
    return F.shiftleft(F.unix_micros(instant), _SEVERITY_BITS) + severity


def unpack_verdict_time(packed: Column | str) -> Column:
    return F.timestamp_micros(F.shiftright(packed, _SEVERITY_BITS))


def unpack_verdict_severity(packed: Column | str) -> Column:
    return F.pmod(packed, F.lit(1 << _SEVERITY_BITS)).cast("int")
