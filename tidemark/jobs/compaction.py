"""Compact the small files written by daily loads into a few large files per sampling year."""

import logging
import math
import uuid
from collections import Counter, defaultdict
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.times import utc_date
from tidemark.jobs.common import open_warehouse
from tidemark.jobs.results import update_results
from tidemark.jobs.star import moving_results
from tidemark.names import RESULTS
from tidemark.sources.tables import SAMPLE_COLUMNS
from tidemark.warehouse import ReplaceParts, Warehouse

log = logging.getLogger(__name__)

MAX_ROWS_PER_FILE = 1_000_000

# Row counts by sampling year and file: {year: {file: row count}}.
FileLayout = dict[int, dict[str, int]]


class YearReport(NamedTuple):
    year: int
    rows_before: int
    files_before: int
    rows_after: int
    files_after: int


class CompactionResult(NamedTuple):
    """Compaction summary. ``superseded`` lists warehouse-owned files that are now unreferenced but not deleted."""

    years: list[YearReport]
    superseded: list[str]


def compact_results(
    warehouse: Warehouse, max_rows: int = MAX_ROWS_PER_FILE
) -> CompactionResult:
    """Compact each year of n rows into at most ``2 * ceil(n / max_rows)`` single-year files of up to ``max_rows`` rows.

    Years that already have this layout are skipped. Row contents, bookmarks and input files are unchanged.
    """
    layout_before = layout_after = _scan_file_layout(warehouse)
    if years := _find_fragmented_years(layout_before, max_rows):
        with moving_results(warehouse):
            _rewrite_years(warehouse, layout_before, years, max_rows)
        layout_after = _scan_file_layout(warehouse)
    reports = [
        YearReport(
            year,
            sum(files.values()),
            len(files),
            sum(layout_after[year].values()),
            len(layout_after[year]),
        )
        for year, files in sorted(layout_before.items())
    ]
    for report in reports:
        log.info("%d: %d rows in %d files, now %d rows in %d files", *report)
    replaced = sorted(
        {
            warehouse.folder.decode(file)
            for year in years
            for file in layout_before[year]
        }
    )
    superseded = [
        file for file in replaced if file.startswith(f"{warehouse.folder.uri}/")
    ]
    for file in superseded:
        log.info("No table reads %s any more", file)
    return CompactionResult(reports, superseded)


def _sample_year() -> Column:
    return F.year(utc_date("taken_at"))


def _scan_file_layout(warehouse: Warehouse) -> FileLayout:
    """Count rows per year and file in a single-column scan. The result is about the size of Spark's own file index."""
    layout = defaultdict(dict)
    for year, file, n_rows in (
        warehouse.read(RESULTS, file_column="file")
        .groupBy(_sample_year(), "file")
        .count()
        .collect()
    ):
        layout[year][file] = n_rows
    return layout


def _find_fragmented_years(layout: FileLayout, max_rows: int) -> set[int]:
    years_per_file = Counter(file for files in layout.values() for file in files)
    return {
        year
        for year, files in layout.items()
        if len(files) > 2 * math.ceil(sum(files.values()) / max_rows)
        or any(
            n_rows > max_rows or years_per_file[file] > 1
            for file, n_rows in files.items()
        )
    }


def _rewrite_years(
    warehouse: Warehouse, layout: FileLayout, years: set[int], max_rows: int
) -> None:
    """Hash-partition each year's n rows into ``ceil(n / max_rows)`` buckets, each with at most one partly filled file."""

    def get_parts_for_years(selected_years: set[int]) -> set[str]:
        return warehouse.parts_holding(
            RESULTS, {file for year in selected_years for file in layout[year]}
        )

    if mixed_parts := get_parts_for_years(years) & get_parts_for_years(
        layout.keys() - years
    ):
        warehouse.split_into_files(RESULTS, mixed_parts)
    parts = get_parts_for_years(years)
    bucket_counts = {
        year: math.ceil(sum(layout[year].values()) / max_rows) for year in years
    }
    n_buckets = F.element_at(
        F.map_from_arrays(F.lit([*bucket_counts]), F.lit([*bucket_counts.values()])),
        _sample_year(),
    )
    bucket = F.pmod(F.xxhash64("_row_id", "_load_id"), n_buckets)
    df = warehouse.read(RESULTS, parts).repartition(
        sum(bucket_counts.values()), _sample_year(), bucket
    )
    warehouse.commit(
        ReplaceParts(
            RESULTS,
            df,
            F.format_string(f"%d-{uuid.uuid4().hex}", _sample_year()),
            parts,
            max_rows,
        )
    )


def results_compaction(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    max_rows: int = MAX_ROWS_PER_FILE,
) -> DataFrame:
    """Append the landed results, compact the table, and return every row with its file."""
    warehouse = open_warehouse(spark, location)
    update_results(warehouse, data_dir)
    compact_results(warehouse, max_rows)
    return warehouse.read(RESULTS, file_column="file_id").select(
        *SAMPLE_COLUMNS, "_load_id", "_row_id", "file_id"
    )
