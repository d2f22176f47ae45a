"""Incremental loading with a single high-water mark on a timestamp column.

The mark before a load is the maximum timestamp of all earlier loads, so one aggregation gives the marks
for every load, and a backlog of loads can be filtered in a single pass.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class HighWaterMarks:
    """The high-water mark before each load, and the final mark after the last one.

    All times are epoch microseconds, because a record's timestamp may be outside the range of ``datetime``.
    """

    before_load: dict[int, int]
    final: int

    def met_by(self, load_ts: str) -> Column:
        """Look up the mark before each row's load. A join would shuffle all of a load's records to one task."""
        loads = F.lit(list(self.before_load.keys())).cast("array<bigint>")
        marks = F.lit(list(self.before_load.values())).cast("array<bigint>")
        return F.timestamp_micros(
            F.try_element_at(F.map_from_arrays(loads, marks), F.unix_micros(load_ts))
        )


def get_high_water_mark(stored: DataFrame, cursor_col: str, initial: datetime) -> int:
    """Return the greater of the maximum stored cursor value and ``initial``, in epoch microseconds."""
    return stored.agg(
        F.unix_micros(F.greatest(F.max(cursor_col), F.lit(initial)))
    ).first()[0]


def advance_high_water_marks(
    records: DataFrame, cursor_col: str, initial_mark: int
) -> HighWaterMarks:
    """Advance ``initial_mark`` through the loads in ``records``. Collects one row per load to the driver."""
    max_per_load = (
        records.where(F.isnotnull(cursor_col))
        .groupBy(F.unix_micros("load_ts"))
        .agg(F.unix_micros(F.max(cursor_col)))
    )
    mark, before_load = initial_mark, {}
    for load_micros, max_cursor in sorted(max_per_load.collect()):
        before_load[load_micros] = mark
        mark = max(mark, max_cursor)
    return HighWaterMarks(before_load, mark)


def filter_new_records(
    records: DataFrame,
    cursor_col: str,
    marks: HighWaterMarks,
    stored_at_mark: DataFrame,
) -> DataFrame:
    """Return records above their load's high-water mark, plus those at the mark with an unseen ``_row_id``.

    ``stored_at_mark`` holds the ``_row_id`` of the records already stored at the initial mark. Records
    below the mark are dropped, and duplicates within a single load are kept.
    """
    cursor = F.col(cursor_col)
    mark = marks.met_by("load_ts")
    boundary_records = records.where(
        F.unix_micros(cursor).isin(*set(marks.before_load.values()))
    )
    known_ids = (
        boundary_records.selectExpr("_row_id AS _known_id", "load_ts AS _known_since")
        .unionByName(
            stored_at_mark.selectExpr("_row_id AS _known_id"), allowMissingColumns=True
        )
        .distinct()
    )
    seen_before = F.expr(
        "_row_id = _known_id AND (_known_since IS NULL OR _known_since < load_ts)"
    )
    return records.where(cursor > mark).unionByName(
        records.where(cursor == mark).join(known_ids, seen_before, "left_anti")
    )
