"""Streaming jobs that build alerts and incremental aggregates from samples. Samples may arrive out of order."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.times import (
    utc_date,
    utc_midnight,
    pack_verdict,
    unpack_verdict_severity,
    unpack_verdict_time,
)
from tidemark.jobs.common import open_warehouse
from tidemark.operators.intervals import merge_intervals
from tidemark.operators.relational import top_n_per_group
from tidemark.operators.skew import repartition_for_write, salted_join
from tidemark.operators.tallies import count_join_pairs
from tidemark.plans.dimension import read_sites_with_geography
from tidemark.plans.fact import (
    HAS_OBSERVATION,
    RISK_COUNTS,
    build_fact,
    explode_findings,
    risk_aggregations,
)
from tidemark.sources.tables import stream_table
from tidemark.streaming.runner import run_exactly_once
from tidemark.warehouse import Append, Replace, ReplaceParts, Warehouse

ALERTS_TABLE = "mart.risk_alerts"
ROLLING_RATES_TABLE = "mart.rolling_rates"
SITE_STATUS_TABLE = "mart.site_status_changes"
SESSIONS_TABLE = "mart.sampling_spells"

SESSION_GAP = timedelta(hours=720)
BATCHES_PER_COMPACTION = 32

_ALERT_SCHEMA = "_row_id string, id string, taken_at timestamp, alert string, name string, municipality string, region string"
_WINDOW_KEYS = ("region", "water_type", "window_start")
_WINDOW_SCHEMA = (
    "region string, water_type string, window_start timestamp, "
    + ", ".join(f"{name} bigint" for name in RISK_COUNTS)
)


def update_alerts(
    warehouse: Warehouse, samples: DataFrame, site_dim: DataFrame
) -> DataFrame:
    """Append an alert for each bloom and each failed test, enriched with site attributes where available."""
    alerts = explode_findings(samples).withColumnRenamed("finding", "alert")
    sites = site_dim.selectExpr("id", "name", "municipality", "nuts2_name AS region")

    def enrich_alerts(batch_df: DataFrame) -> Append:
        return Append(
            ALERTS_TABLE, salted_join(batch_df, sites, ["id"], spread_by=["_row_id"])
        )

    run_exactly_once(alerts, warehouse, ALERTS_TABLE, enrich_alerts)
    return warehouse.read_or_empty(ALERTS_TABLE, _ALERT_SCHEMA)


def update_rolling_rates(
    warehouse: Warehouse, samples: DataFrame, site_dim: DataFrame
) -> DataFrame:
    """Update counts and rates per region and water type over 21-day sliding windows that start every Monday.

    Counts are additive, so the stored table is the only state. This lets each micro-batch pre-aggregate
    skewed sites before joining the dimension, which a stream-static join would not allow.
    """
    week_start = utc_midnight(F.trunc("sample_date", "week")).alias("monday")
    observations = samples.where(HAS_OBSERVATION).select(
        "id", week_start, *RISK_COUNTS.values()
    )
    sites = site_dim.selectExpr(
        "id", "nuts2_name AS region", "water_type_status_code AS water_type"
    ).dropna()

    def merge_counts(batch_df: DataFrame) -> Replace:
        weekly_counts = count_join_pairs(
            batch_df, sites, ["region", "water_type"], ["monday"], RISK_COUNTS
        )
        # Windows are aligned to the epoch (Thursday 1970-01-01), so a four-day offset starts them on Mondays.
        windowed = weekly_counts.withColumn(
            "window_start", F.window("monday", "21 days", "7 days", "4 days")["start"]
        )
        combined = windowed.unionByName(
            warehouse.read_or_empty(ROLLING_RATES_TABLE, _WINDOW_SCHEMA),
            allowMissingColumns=True,
        )
        totals = combined.groupBy(*_WINDOW_KEYS).agg(
            *(F.sum(name).alias(name) for name in RISK_COUNTS)
        )
        return Replace(
            ROLLING_RATES_TABLE, totals.select(*_WINDOW_KEYS, *risk_aggregations())
        )

    run_exactly_once(observations, warehouse, ROLLING_RATES_TABLE, merge_counts)
    return warehouse.read_or_empty(ROLLING_RATES_TABLE, _WINDOW_SCHEMA).select(
        *_WINDOW_KEYS, *risk_aggregations()
    )


def aggregate_site_status(samples: DataFrame) -> DataFrame:
    """Return the latest algae and bacteria status for each site, breaking timestamp ties by highest severity."""
    packed_algae = F.when(
        F.col("has_algae_data"), pack_verdict("taken_at", F.expr("if(is_bloom, 1, 0)"))
    )
    severity = F.expr(
        "CASE WHEN is_bacteria_fail THEN 2 WHEN is_bacteria_warning THEN 1 ELSE 0 END"
    )
    packed_bacteria = F.when(
        F.col("has_bacteria_data"), pack_verdict("taken_at", severity)
    )
    return samples.groupBy("id").agg(
        F.count("*").alias("n_samples"),
        F.max("taken_at").alias("last_taken_at"),
        unpack_verdict_time(F.max(packed_algae)).alias("algae_at"),
        F.get(
            F.lit(["no_bloom", "bloom"]), unpack_verdict_severity(F.max(packed_algae))
        ).alias("algae_status"),
        unpack_verdict_time(F.max(packed_bacteria)).alias("bacteria_at"),
        F.get(
            F.lit(["pass", "warning", "fail"]),
            unpack_verdict_severity(F.max(packed_bacteria)),
        ).alias("bacteria_status"),
    )


def get_current_statuses(changes: DataFrame) -> DataFrame:
    """Return the latest stored status for each site, ordered by ``n_samples``, which increases with every change."""
    return top_n_per_group(changes, ["id"], [F.desc("n_samples")])


def update_site_status(
    warehouse: Warehouse,
    samples: DataFrame,
    batches_per_compaction: int = BATCHES_PER_COMPACTION,
) -> DataFrame:
    """Run ``aggregate_site_status`` as a stateful aggregation and upsert the sites that change.

    State is only a few numbers per site. The table is merge-on-read: each micro-batch appends its changed sites,
    and readers deduplicate with ``get_current_statuses``. Periodic compaction drops superseded rows.
    """
    statuses = aggregate_site_status(samples)

    def upsert(updates_df: DataFrame) -> Append | Replace:
        if len(warehouse.parts(SITE_STATUS_TABLE)) < batches_per_compaction:
            return Append(SITE_STATUS_TABLE, updates_df)
        return Replace(
            SITE_STATUS_TABLE,
            get_current_statuses(
                updates_df.unionByName(warehouse.read(SITE_STATUS_TABLE))
            ),
        )

    run_exactly_once(statuses, warehouse, SITE_STATUS_TABLE, upsert, mode="update")
    return get_current_statuses(
        warehouse.read_or_empty(SITE_STATUS_TABLE, statuses.schema)
    )


def update_sampling_sessions(
    warehouse: Warehouse, samples: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Group each site's samples into sessions of samples at most ``gap`` apart. A late sample may merge two sessions.

    Spark's session windows would sort all samples of a site in one task; merging intervals avoids that.
    Sessions are partitioned by end year, and a micro-batch rewrites only the partitions it can affect.
    """
    single_sample_sessions = samples.selectExpr(
        "id",
        "taken_at AS first_taken_at",
        "taken_at AS last_taken_at",
        "1L AS n_samples",
        "if(is_bacteria_fail, 1L, 0L) AS n_fails",
    )

    def merge_sessions(batch_df: DataFrame) -> ReplaceParts:
        years = warehouse.parts(SESSIONS_TABLE)
        if years:
            min_year = batch_df.agg(
                F.year(utc_date(F.min("first_taken_at")) - (gap.days + 1))
            ).first()[0]
            years = [
                year for year in years if min_year is not None and int(year) >= min_year
            ]
        combined = batch_df.unionByName(
            warehouse.read_or_empty(
                SESSIONS_TABLE, single_sample_sessions.schema, years
            )
        )
        sessions = merge_intervals(
            combined,
            "id",
            "first_taken_at",
            "last_taken_at",
            gap,
            ["n_samples", "n_fails"],
        )
        end_year = F.year(utc_date("last_taken_at"))
        return ReplaceParts(
            SESSIONS_TABLE, repartition_for_write(sessions, end_year), end_year, years
        )

    run_exactly_once(single_sample_sessions, warehouse, SESSIONS_TABLE, merge_sessions)
    return warehouse.read_or_empty(SESSIONS_TABLE, single_sample_sessions.schema)


def stream_fact(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the raw results in ``data_dir`` as a stream of decoded samples."""
    return build_fact(stream_table(spark, data_dir, "raw_results", files_per_batch))


def risk_alerts_stream(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Generate alerts for new samples and return all alerts to date."""
    site_dim = read_sites_with_geography(spark, data_dir)
    return update_alerts(
        open_warehouse(spark, location), stream_fact(spark, data_dir), site_dim
    )


def rolling_rates_stream(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Update and return the three-week rolling bloom and failure rates."""
    site_dim = read_sites_with_geography(spark, data_dir)
    return update_rolling_rates(
        open_warehouse(spark, location), stream_fact(spark, data_dir), site_dim
    )


def site_status_stream(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Update and return the latest status of each site."""
    return update_site_status(
        open_warehouse(spark, location), stream_fact(spark, data_dir)
    )


def sampling_spells_stream(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Update and return the sampling sessions. Gaps between sessions are winter breaks or lapses in monitoring."""
    return update_sampling_sessions(
        open_warehouse(spark, location), stream_fact(spark, data_dir)
    )
