"""Manually maintained seed tables in the core schema: geography, municipality aliases and status code lookups."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.codes import ALGAL, ASSESS, QUALITY_CLASS, WATER_TYPE, Lookup
from tidemark.jobs.common import open_warehouse
from tidemark.names import ALIASES, MUNICIPALITIES
from tidemark.operators.constraints import not_null, primary_key, unique
from tidemark.operators.relational import create_literal_df, union_all
from tidemark.plans.dimension import GEOGRAPHY_COLUMNS
from tidemark.sources.tables import (
    CODED_COLUMNS,
    SCHEMAS,
    read_municipality_csv,
    read_table,
)
from tidemark.warehouse import Replace, TableReport, Warehouse

# Table name and ID column for each lookup.
LOOKUP_TABLES = {
    ALGAL: ("core.ref_lookup_algal_id", "algal_id"),
    ASSESS: ("core.ref_lookup_bacteria_assess_id", "assess_id"),
    WATER_TYPE: ("core.ref_lookup_water_type_id", "water_type_id"),
    QUALITY_CLASS: ("core.ref_lookup_quality_class_id", "quality_class_id"),
}

# Known spellings used by the API, paired with the official municipality names.
KNOWN_ALIASES = (("Malung", "Malung-Sälen"), ("Upplands-Väsby", "Upplands Väsby"))


def store_geography(
    warehouse: Warehouse, master: DataFrame, aliases: DataFrame | None = None
) -> list[TableReport]:
    """Replace the geography and alias tables, rejecting duplicate names that would fan out the join to sites."""
    if aliases is None:
        aliases = create_literal_df(
            warehouse.spark, SCHEMAS["municipality_aliases"], KNOWN_ALIASES
        )
    constraints = [
        primary_key(MUNICIPALITIES, master, "municipality"),
        primary_key(ALIASES, aliases, "source_name"),
        not_null(ALIASES, aliases, "canonical_name"),
    ]
    geography = master.select(*GEOGRAPHY_COLUMNS)
    return warehouse.replace(
        Replace(MUNICIPALITIES, geography), Replace(ALIASES, aliases), rules=constraints
    )


def load_seed_file(
    warehouse: Warehouse, csv_path: str, aliases: DataFrame | None = None
) -> list[TableReport]:
    """Replace the geography table with the master list from a CSV file, and replace the alias table too."""
    return store_geography(
        warehouse, read_municipality_csv(warehouse.spark, csv_path), aliases
    )


def store_lookups(
    warehouse: Warehouse, lookups: Mapping[Lookup, tuple[str, str]] = LOOKUP_TABLES
) -> list[TableReport]:
    """Replace the lookup tables, which give dashboards the labels and display order of each code."""
    constraints, writes = [], []
    for lookup, (table, id_column) in lookups.items():
        schema = f"{id_column} int, status_code string, status_label_sv string, sort_order int"
        lookup_df = create_literal_df(warehouse.spark, schema, lookup.codes)
        constraints += [primary_key(table, lookup_df, id_column)]
        constraints += [
            not_null(table, lookup_df, column)
            for column in ("status_code", "status_label_sv")
        ]
        if lookup.name != QUALITY_CLASS.name:
            constraints.append(unique(table, lookup_df, "status_code"))
        writes.append(Replace(table, lookup_df))
    return warehouse.replace(*writes, rules=constraints)


def code_lookups_refresh(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Rebuild the four lookup tables and return every code with its usage count in the raw tables."""
    warehouse = open_warehouse(spark, location)
    store_lookups(warehouse)
    codes = union_all(
        warehouse.read(table).selectExpr(
            f"'{lookup.name}' AS lookup",
            f"{id_column} AS id",
            "status_code",
            "status_label_sv",
            "sort_order",
        )
        for lookup, (table, id_column) in LOOKUP_TABLES.items()
    )
    raw_values = union_all(
        read_table(spark, data_dir, table).selectExpr(
            f"'{lookup.name}' AS lookup", f"{column} AS id"
        )
        for table, columns in CODED_COLUMNS.items()
        for column, lookup in columns.items()
    )
    usage_counts = raw_values.groupBy("lookup", "id").agg(F.count("*").alias("n_uses"))
    return codes.join(usage_counts, ["lookup", "id"], "left").fillna({"n_uses": 0})
