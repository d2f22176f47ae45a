"""Build the sample fact table: one decoded row per stored result, with no joins or shuffles."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.codes import ALGAL, ASSESS
from tidemark.functions.numbers import parse_number, percent
from tidemark.functions.times import (
    start_of_year,
    utc_date,
    pack_verdict,
    unpack_verdict_severity,
    unpack_verdict_time,
)
from tidemark.operators.relational import project
from tidemark.sources.tables import read_table

# Default as-of date for reports over a data directory. The CLI passes today's date instead.
DEFAULT_AS_OF = date(2025, 7, 13)

# SQL condition for samples that have algae or bacteria data.
HAS_OBSERVATION = "has_algae_data OR has_bacteria_data"

# Maps the numerators and denominators of the two KPI rates to the flag columns they count.
RISK_COUNTS = {
    "algae_samples": "has_algae_data",
    "bloom_events": "is_bloom",
    "bacteria_samples": "has_bacteria_data",
    "bacteria_fails": "is_bacteria_fail",
}


def build_fact(
    results_df: DataFrame, lineage: Sequence[str] = ("_load_id", "_row_id")
) -> DataFrame:
    """Decode batch or streaming results into fact rows, without filtering or deduplicating.

    Flags are nullable: null means that the code was missing or unknown. A fail for either bacterium
    suppresses a warning for the other. Dates are in UTC and use the calendar year but the ISO week.
    """
    sample_date = utc_date("taken_at")
    ecoli_cols = _bacteria_columns("ecoli", "escherichia_coli")
    enterococci_cols = _bacteria_columns("enterococci", "intestinal_enterococci")
    has_fail = ecoli_cols["is_ecoli_fail"] | enterococci_cols["is_enterococci_fail"]
    has_warning = (
        ecoli_cols["is_ecoli_warning"] | enterococci_cols["is_enterococci_warning"]
    )
    return project(
        results_df,
        {
            "id": "_waters_id",
            "taken_at": "taken_at",
            "sample_date": sample_date,
            "sample_year": F.year(sample_date),
            "sample_month": F.month(sample_date),
            "sample_week": F.weekofyear(sample_date),
            "algal_id": ALGAL.known_id("algal_id"),
            "algal_status_code": ALGAL.status("algal_id"),
            "has_algae_data": ALGAL.flag("algal_id", "bloom", "no_bloom"),
            "is_bloom": ALGAL.flag("algal_id", "bloom"),
            **ecoli_cols,
            **enterococci_cols,
            "has_bacteria_data": ecoli_cols["has_ecoli_data"]
            | enterococci_cols["has_enterococci_data"],
            "is_bacteria_fail": has_fail,
            "is_bacteria_warning": F.when(has_fail, False).otherwise(has_warning),
            "water_temp": parse_number(F.col("water_temp")),
            **{name: name for name in lineage},
        },
    )


def _bacteria_columns(name: str, source_prefix: str) -> dict[str, Column | str]:
    assess_id_col = f"{source_prefix}_assess_id"
    return {
        f"{name}_assess_id": assess_id_col,
        f"{name}_status_code": ASSESS.status(assess_id_col),
        f"{name}_count": f"{source_prefix}_count",
        f"{name}_count_prefix": f"{source_prefix}_prefix",
        f"has_{name}_data": ASSESS.flag(assess_id_col, "pass", "warning", "fail"),
        f"is_{name}_fail": ASSESS.flag(assess_id_col, "fail"),
        f"is_{name}_warning": ASSESS.flag(assess_id_col, "warning"),
    }


def filter_by_year_range(
    fact_df: DataFrame, first: int | None = None, last: int | None = None
) -> DataFrame:
    """Keep samples from calendar years ``first`` to ``last``, inclusive.

    The year predicate prunes partitions of the stored fact table; the equivalent timestamp predicate is pushed
    down to raw scans.
    """
    if first is not None:
        fact_df = fact_df.where(
            (F.col("sample_year") >= first)
            & (F.col("taken_at") >= start_of_year(first))
        )
    if last is not None:
        fact_df = fact_df.where(
            (F.col("sample_year") <= last)
            & (F.col("taken_at") < start_of_year(last + 1))
        )
    return fact_df


def get_latest_findings(fact_df: DataFrame) -> DataFrame:
    """Return each site's latest observation time and whether any sample at that time is a bloom or a bacteria fail."""
    latest_bloom, latest_fail = (
        F.max(pack_verdict("taken_at", F.expr(f"if({flag}, 1, 0)")))
        for flag in ("is_bloom", "is_bacteria_fail")
    )
    return (
        fact_df.where(HAS_OBSERVATION)
        .groupBy("id")
        .agg(
            unpack_verdict_time(latest_bloom).alias("taken_at"),
            (unpack_verdict_severity(latest_bloom) > 0).alias("is_bloom"),
            (unpack_verdict_severity(latest_fail) > 0).alias("is_bacteria_fail"),
        )
    )


def explode_findings(fact_df: DataFrame) -> DataFrame:
    """Return one row per sample and ``finding`` (``bloom`` or ``bacteria_fail``). A sample can have both."""
    findings_expr = "array_compact(array(if(is_bloom, 'bloom', NULL), if(is_bacteria_fail, 'bacteria_fail', NULL)))"
    unsafe_df = fact_df.where("is_bloom OR is_bacteria_fail")
    return unsafe_df.selectExpr(
        "_row_id", "id", "taken_at", f"explode({findings_expr}) AS finding"
    )


def risk_aggregations() -> list[Column | str]:
    """Return the ``RISK_COUNTS`` columns of a group, with each pair of counts followed by its unrounded rate."""
    return [
        "algae_samples",
        "bloom_events",
        percent("bloom_events", "algae_samples").alias("bloom_rate_pct"),
        "bacteria_samples",
        "bacteria_fails",
        percent("bacteria_fails", "bacteria_samples").alias("bacteria_fail_rate_pct"),
    ]


def read_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table as a view over the raw results in a data directory."""
    return build_fact(read_table(spark, data_dir, "raw_results"))
