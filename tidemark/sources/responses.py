"""Validate landed HTTP responses and extract their records.

A response is valid if its status is 200 and its body is exactly one complete JSON object. Responses that
share a ``load_ts`` form one load.
"""

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.operators.skew import repartition_small_scan

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_error",
}

# Randomized so that a response body cannot spoof the end of its envelope.
_SENTINEL_KEY = f"seal_{uuid.uuid4().hex}"


def parse_bodies(
    responses_df: DataFrame, body_schema: str, keep_copies: bool = False
) -> DataFrame:
    """Replace ``body`` with ``doc``: the body parsed as ``body_schema``, or null if the response is invalid.

    Responses are deduplicated by ``response_id``, which shuffles every body. Typed bodies are shuffled after
    parsing, but variant bodies are shuffled as text because variants are much larger. Callers that deduplicate
    anyway, or can do so later on far fewer rows, can skip this shuffle with ``keep_copies``.

    ``from_json`` ignores content after the first value and returns partial results for truncated input. Wrapping
    the body in an envelope detects both cases, because the trailing sentinel is then missing or misplaced. For
    duplicate JSON keys, the last value wins. Variants require a session setting for that, which is enabled here.
    """
    uses_variant = "variant" in body_schema
    if uses_variant:
        responses_df.sparkSession.conf.set(
            "spark.sql.variant.allowDuplicateKeys", "true"
        )
        element_type = "variant"
        doc_sql = f"try_cast(get({_SENTINEL_KEY}, 0) AS {body_schema})"
        has_sentinel = (
            f"try_variant_get(get({_SENTINEL_KEY}, 1), '$.{_SENTINEL_KEY}', 'boolean')"
        )
    else:
        element_type = (
            StructType.fromDDL(body_schema).add(_SENTINEL_KEY, "boolean").simpleString()
        )
        doc_sql = f"get({_SENTINEL_KEY}, 0)"
        has_sentinel = f"get({_SENTINEL_KEY}, 1).{_SENTINEL_KEY}"
    prefix = f'{{"{_SENTINEL_KEY}":['
    suffix = f',{{"{_SENTINEL_KEY}":true}}]}}'
    wrapped_body = F.expr(
        f"CASE WHEN status = 200 THEN concat('{prefix}', body, '{suffix}') END"
    )
    envelope = F.from_json(
        wrapped_body,
        f"{_SENTINEL_KEY} array<{element_type}>, _error string",
        _STRICT_JSON_OPTIONS,
    )
    valid_doc = F.expr(
        f"CASE WHEN _error IS NULL AND {has_sentinel} THEN {doc_sql} END"
    )
    bodies_df = repartition_small_scan(responses_df, "response_id")
    if uses_variant and not keep_copies:
        bodies_df = bodies_df.dropDuplicates(["response_id"])
    # Use a generator so the body is parsed once; a plain column would be re-parsed for every pushed-down filter.
    inlined_df = bodies_df.select("*", F.inline_outer(F.array(envelope)))
    passthrough_cols = [name for name in responses_df.columns if name != "body"]
    parsed_df = inlined_df.select(
        *passthrough_cols,
        (valid_doc if uses_variant else valid_doc.dropFields(_SENTINEL_KEY)).alias(
            "doc"
        ),
    )
    return (
        parsed_df
        if uses_variant or keep_copies
        else parsed_df.dropDuplicates(["response_id"])
    )


def flag_valid_responses(responses_df: DataFrame) -> DataFrame:
    """Replace ``body`` with a ``good`` flag that marks valid responses. Duplicates are kept."""
    parsed_df = parse_bodies(responses_df, "struct<anything: string>", keep_copies=True)
    return parsed_df.withColumn("good", F.isnotnull("doc")).drop("doc")


def explode_records(
    parsed_df: DataFrame, field: str, keep_failed: bool = False
) -> DataFrame:
    """Explode the array ``doc.<field>`` into ``_list_idx`` and ``record``, keeping the response's columns.

    With ``keep_failed``, each invalid response produces one row with a null ``_list_idx``.
    """
    if not keep_failed:
        return parsed_df.select(
            "*", F.posexplode(f"doc.{field}").alias("_list_idx", "record")
        ).drop("doc")
    flagged_df = parsed_df.withColumn("_failed", F.isnull("doc"))
    exploded_df = flagged_df.select(
        "*", F.posexplode_outer(f"doc.{field}").alias("_list_idx", "record")
    )
    return exploded_df.where("_failed OR _list_idx IS NOT NULL").drop("doc", "_failed")


def get_latest_load_time(responses_df: DataFrame) -> datetime | None:
    max_load_ts = responses_df.agg(F.max("load_ts")).first()[0]
    return max_load_ts and max_load_ts.astimezone(UTC)


def filter_latest_load(responses_df: DataFrame) -> DataFrame:
    """Return the latest load's responses. Its timestamp is collected first to enable predicate pushdown."""
    return responses_df.where(
        F.col("load_ts") == F.lit(get_latest_load_time(responses_df))
    )
