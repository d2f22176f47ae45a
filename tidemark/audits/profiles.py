"""Change logs and point-in-time joins over the SCD Type 2 profile history."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.times import utc_date
from tidemark.operators.history import build_validity_timeline
from tidemark.operators.nested import nest_child_rows
from tidemark.operators.relational import explode_variants
from tidemark.operators.running import over_earlier_rows
from tidemark.operators.skew import find_hot_keys, salted_join
from tidemark.plans.source import open_source
from tidemark.sources.tables import PROFILE_FIELDS


def diff_profile_versions(profiles: DataFrame, classifications: DataFrame) -> DataFrame:
    """Return one row per field changed between consecutive versions of a site, with old and new values as strings.

    The classification list is treated as a single field, formatted like ``2024:1,2023:2``.
    """
    entries_expr = (
        "transform(entries, e -> concat_ws('', e.year, ':', e.quality_class_id))"
    )
    string_exprs = {field: f"string({field})" for field in PROFILE_FIELDS}
    string_exprs["classifications"] = f"nullif(array_join({entries_expr}, ','), '')"
    struct_fields = ", ".join(
        f"{expr} AS {field}" for field, expr in string_exprs.items()
    )
    versions = (
        nest_child_rows(profiles, classifications, "entries")
        .selectExpr(
            "_waters_id",
            "_row_id",
            "unix_micros(_valid_from) AS micros",
            f"struct({struct_fields}) AS new",
        )
        .withColumn("previous", F.expr("struct(micros, _row_id, new AS old)"))
    )
    hot_keys = find_hot_keys(profiles, "_waters_id")
    version_pairs = over_earlier_rows(
        versions,
        "_waters_id",
        "micros",
        {"previous": F.max},
        hot_keys,
        ties=["_row_id"],
    )
    fields = {
        name: {"old_value": f"previous.old.{name}", "new_value": f"new.{name}"}
        for name in string_exprs
    }
    return (
        version_pairs.where("previous IS NOT NULL")
        .withColumn("changed_at", F.timestamp_micros("micros"))
        .select(
            "_waters_id", "_row_id", "changed_at", explode_variants("field", fields)
        )
        .where("old_value IS DISTINCT FROM new_value")
    )


def join_profile_as_of_sampling(results: DataFrame, profiles: DataFrame) -> DataFrame:
    """Join each sample to the profile version valid at sampling time, returning exactly one row per sample.

    ``match_kind`` is ``valid`` for a regular match, ``earliest`` if the sample predates the site's history and
    falls back to the first version, or ``none`` for history gaps, closed-out sites and unknown sites.
    """
    timeline = build_validity_timeline(
        profiles, "_waters_id", ["bathing_water__name", "bathing_water__water_type_id"]
    )
    samples = results.select("_row_id", "_waters_id", "taken_at")
    valid_from_year = F.year(utc_date("_valid_from"))
    min_year, max_year = (
        F.lit(year or 0)
        for year in profiles.agg(F.min(valid_from_year), F.max(valid_from_year)).first()
    )

    def clamp_year(timestamp_col: str, default: Column) -> Column:
        return F.least(
            F.greatest(F.coalesce(F.year(utc_date(timestamp_col)), default), min_year),
            max_year,
        )

    # Bin the range join by year so a sample is compared only with its site's intervals in that year.
    # Years outside the history are clamped to its first or last year.
    intervals_by_year = timeline.withColumn(
        "year",
        F.explode(
            F.sequence(clamp_year("starts", min_year), clamp_year("ends", max_year))
        ),
    )
    in_interval = F.expr(
        "(starts IS NULL OR starts <= taken_at) AND (ends IS NULL OR taken_at < ends)"
    )
    samples_by_year = samples.withColumn("year", clamp_year("taken_at", min_year))
    return salted_join(
        samples_by_year,
        intervals_by_year,
        ["_waters_id", "year"],
        spread_by=["_row_id"],
        condition=in_interval,
    ).selectExpr(
        *samples.columns,
        "CASE WHEN version IS NULL THEN 'none' WHEN starts IS NULL THEN 'earliest' ELSE 'valid' END AS match_kind",
        "version._row_id AS profile_row_id",
        "version._valid_from AS valid_from",
        "version.bathing_water__name AS name",
        "version.bathing_water__water_type_id AS water_type_id",
    )


def profile_change_log(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return a field-level change log of the site profiles."""
    source = open_source(spark, data_dir, location)
    profiles = source.table("raw_profiles")
    return diff_profile_versions(profiles, source.table("raw_classifications"))


def samples_point_in_time(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return every sample with its site's name and water type as of the sampling time."""
    source = open_source(spark, data_dir, location)
    results = source.table("raw_results")
    profiles = source.table("raw_profiles")
    return join_profile_as_of_sampling(results, profiles)
