"""Raw table audits: key constraints, table profiles, undecodable values and duplicate samples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.codes import ALGAL, ASSESS
from tidemark.functions.numbers import parse_number
from tidemark.operators.constraints import (
    check_constraints,
    not_null,
    primary_key,
    unique,
)
from tidemark.operators.history import get_open_versions
from tidemark.operators.profiling import profile_table
from tidemark.operators.relational import explode_variants, union_all
from tidemark.operators.skew import salted_join
from tidemark.plans.source import open_source
from tidemark.scratch import stage
from tidemark.sources.tables import (
    CODED_COLUMNS,
    MEASUREMENT_FIELDS,
    NUMERIC_TEXT_COLUMNS,
    SAMPLE_KEY,
)

PROFILED_TABLES = (
    "raw_results",
    "raw_profiles",
    "raw_classifications",
    "municipality_master",
)


def count_undecodable_values(table_name: str, df: DataFrame) -> DataFrame:
    """Count a raw table's unknown codes and unparseable numbers per column and value, in a single pass."""
    is_invalid = {
        column: ~F.col(column).isin(lookup.ids)
        for column, lookup in CODED_COLUMNS[table_name].items()
    }
    is_invalid |= {
        column: parse_number(F.col(column)).isNull()
        for column in NUMERIC_TEXT_COLUMNS.get(table_name, ())
    }
    invalid_values = {
        column: {"raw_value": F.when(condition, F.col(column).cast("string"))}
        for column, condition in is_invalid.items()
    }
    return (
        df.select(
            F.lit(table_name).alias("table_name"),
            explode_variants("column_name", invalid_values),
        )
        .where("raw_value IS NOT NULL")
        .groupBy("table_name", "column_name", "raw_value")
        .agg(F.expr("count(*) AS n_rows"))
    )


def find_duplicate_samples(results: DataFrame) -> DataFrame:
    """Return one row per duplicated sample key (site and time), flagging conflicting verdicts."""
    is_ecoli_fail = ASSESS.flag("escherichia_coli_assess_id", "fail")
    is_enterococci_fail = ASSESS.flag("intestinal_enterococci_assess_id", "fail")
    risk_flags = [is_ecoli_fail | is_enterococci_fail, ALGAL.flag("algal_id", "bloom")]
    conflict_flags = [
        F.count_if(flag).between(1, F.count("*") - 1) for flag in risk_flags
    ]
    duplicates = (
        results.groupBy(*SAMPLE_KEY)
        .agg(
            F.count("*").alias("n_rows"),
            F.greatest(*conflict_flags).alias("verdict_conflict"),
        )
        .where("n_rows > 1")
    )
    # Distinct counts are expensive, so compute them only for the few duplicated keys.
    return (
        salted_join(
            results,
            stage(duplicates),
            SAMPLE_KEY,
            spread_by=["_row_id"],
            how="inner",
            size="n_rows",
        )
        .groupBy(*duplicates.columns)
        .agg(
            F.count_distinct("_load_id").alias("n_loads"),
            F.count_distinct(F.struct(*MEASUREMENT_FIELDS)).alias("n_variants"),
        )
        .select(*SAMPLE_KEY, "n_rows", "n_loads", "n_variants", "verdict_conflict")
    )


def constraint_check(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Check the raw tables against their expected primary key, unique and not-null constraints.

    This only reports violations. To enforce constraints on write, pass them to ``Warehouse.replace``.
    """
    source = open_source(spark, data_dir, location)
    aliases = "municipality_aliases", source.table("municipality_aliases")
    profiles = "raw_profiles", get_open_versions(source.table("raw_profiles"))
    classifications = "raw_classifications", source.table("raw_classifications")
    results = "raw_results", source.table("raw_results")
    return check_constraints(
        [
            primary_key(*aliases, "source_name"),
            not_null(*aliases, "canonical_name"),
            primary_key(*profiles, "_waters_id"),
            not_null(*profiles, "bathing_water__name"),
            primary_key(*classifications, "_parent_id", "year"),
            not_null(*classifications, "quality_class_id"),
            primary_key(*results, "_row_id"),
            unique(*results, *SAMPLE_KEY),
        ]
    )


def table_profile(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Profile the raw tables' sizes, column types and null counts. Types come from the stored file schemas."""
    source = open_source(spark, data_dir, location)
    return union_all(
        profile_table(table, source.as_stored(table)) for table in PROFILED_TABLES
    )


def decode_loss_report(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Report raw values that are silently converted to null in the dimension and fact tables."""
    source = open_source(spark, data_dir, location)
    return union_all(
        count_undecodable_values(table, source.table(table)) for table in CODED_COLUMNS
    )


def repeated_samples(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Report duplicate samples stored by the append-only load, which enforces no unique key."""
    return find_duplicate_samples(
        open_source(spark, data_dir, location).table("raw_results")
    )
