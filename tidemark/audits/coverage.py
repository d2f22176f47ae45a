"""Coverage audits for sites and samples that are excluded from the regional aggregates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.numbers import percent, round_half_even
from tidemark.operators.tallies import count_where
from tidemark.plans.source import open_source

MAX_EDIT_DISTANCE = 3


def build_coverage_report(dimension: DataFrame) -> DataFrame:
    """Return a one-row report counting dimension rows with no municipality.

    The check passes only if that count is zero. Its severity is always ``WARN``.
    """
    counts = count_where(
        dimension,
        [],
        {"total_locations": "true", "orphaned_locations": "municipality IS NULL"},
    )
    mapped_pct = percent(
        F.expr("total_locations - orphaned_locations"), "total_locations"
    )
    return counts.withColumns(
        {
            "coverage_pct": F.coalesce(round_half_even(mapped_pct, 2), F.lit(0.0)),
            "passed": F.expr("orphaned_locations = 0"),
            "severity": F.lit("WARN"),
        }
    )


def suggest_aliases(
    dimension: DataFrame,
    fact: DataFrame,
    municipalities: DataFrame,
    max_distance: int = MAX_EDIT_DISTANCE,
) -> DataFrame:
    """Fuzzy-match each unmapped municipality name to the master list and count its affected sites and samples."""
    unmapped = dimension.where(
        "municipality IS NULL AND municipality_raw != ''"
    ).select("municipality_raw", "id")
    unmapped_counts = (
        unmapped.distinct()
        .join(fact.groupBy("id").count(), "id", "left")
        .groupBy("municipality_raw")
        .agg(
            F.expr("count(*) AS n_sites"),
            F.expr("coalesce(sum(count), 0) AS n_samples"),
        )
    )
    # Names within n edits differ in length by at most n, so explode those lengths to use as a join key.
    candidates = municipalities.selectExpr(
        "municipality", "lower(municipality) AS folded"
    ).selectExpr(
        "*",
        f"explode(sequence(length(folded) - {max_distance}, length(folded) + {max_distance})) AS near_length",
    )
    distance = F.levenshtein(F.lower("municipality_raw"), "folded")
    is_fuzzy_match = F.expr("length(lower(municipality_raw)) = near_length") & (
        distance <= max_distance
    )
    return (
        unmapped_counts.join(candidates, is_fuzzy_match, "left")
        .groupBy(*unmapped_counts.columns)
        .agg(
            F.min(F.struct(distance.alias("distance"), "municipality")).alias("closest")
        )
        .selectExpr(
            *unmapped_counts.columns,
            "closest.municipality AS suggestion",
            "closest.distance",
        )
    )


def find_orphan_samples(fact: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return one row per sampled site with no current profile: ``retired`` if it once had one, else ``unknown``."""
    sample_stats = fact.groupBy("id").agg(
        F.expr("count(*) AS n_samples"),
        F.expr("count_if(is_bloom) AS n_blooms"),
        F.expr("count_if(is_bacteria_fail) AS n_fails"),
        F.expr("min(taken_at) AS first_taken_at"),
        F.expr("max(taken_at) AS last_taken_at"),
    )
    profile_status = profiles.groupBy(F.col("_waters_id").alias("id")).agg(
        F.expr("bool_or(_valid_to IS NULL) AS is_current"),
        F.expr("max(_valid_to) AS retired_at"),
    )
    orphans = sample_stats.join(profile_status, "id", "left").where(
        "is_current IS NOT TRUE"
    )
    reason_expr = "if(retired_at IS NULL, 'unknown', 'retired') AS reason"
    return orphans.selectExpr(
        "id", reason_expr, "retired_at", *sample_stats.columns[1:]
    )


def municipality_coverage(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Check that every current site maps to a known municipality."""
    return build_coverage_report(open_source(spark, data_dir, location).placed_sites())


def municipality_alias_candidates(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Suggest municipality aliases, with the number of sites and samples each would recover."""
    source = open_source(spark, data_dir, location)
    municipalities = source.table("municipality_master")
    return suggest_aliases(source.placed_sites(), source.fact(), municipalities)


def orphan_samples(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Report samples excluded from all marts and indicators because their site has no current profile."""
    source = open_source(spark, data_dir, location)
    return find_orphan_samples(source.fact(), source.table("raw_profiles"))
