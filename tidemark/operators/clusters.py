"""Exact single-linkage clustering of points by distance and, optionally, by time.

Grid cells and time periods are small enough that all rows in the same cell and period are linked. The graph
therefore needs one node per cell and period, regardless of density, and one linked pair of rows connects two nodes.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import geo
from tidemark.operators.cells import (
    CELL_CAPACITY,
    SUBDIVISION_FACTOR,
    explode_cell_range,
    collect_cell_members,
)
from tidemark.operators.components import connected_components
from tidemark.operators.relational import union_all
from tidemark.operators.skew import salted_join
from tidemark.scratch import stage, stage_with_metric

# Linked points are at most two cells apart on each axis. Joining on blocks of 2**3 cells per side takes
# three or four lookups per cell instead of 124.
_MAX_STEPS, _BLOCK_BITS = 2, 3

_CELL_KEYS = ("node", "period", "cell")


def with_clusters(
    points: DataFrame,
    radius_km: float,
    day: Column | None = None,
    max_days: int = 0,
    capacity: int = CELL_CAPACITY,
) -> DataFrame:
    """Add a ``cluster`` label that rows share if and only if they are directly or transitively linked.

    Two rows are linked if their ``point`` values are within ``radius_km`` of each other and, when a ``day``
    number is given, their days differ by at most ``max_days``.
    """
    max_chord = geo.arc_to_chord_km(radius_km)
    cell_size = (max_chord - geo.RESOLUTION_KM) / math.sqrt(3)
    day = F.lit(0) if day is None else day
    grid_cols = {
        "_day": day,
        "_period": F.floor(day / (max_days + 1)),
        "_cell": geo.to_grid_cell(F.col("point"), cell_size),
    }
    node_id = F.concat_ws(" ", "_period", "_cell.z", "_cell.x", "_cell.y")
    indexed = stage(points.withColumns(grid_cols).withColumn("node", node_id))
    members = indexed.selectExpr(
        "node",
        "_period AS period",
        "_cell AS cell",
        "struct(point, _day AS day) AS member",
    )
    components = connected_components(
        _build_node_edges(members.distinct(), cell_size, max_chord, max_days, capacity)
    )
    labelled = salted_join(indexed, components, ["node"], spread_by=points.columns)
    return labelled.select(
        *points.columns, F.coalesce("component", "node").alias("cluster")
    )


def _build_node_edges(
    members: DataFrame, cell_size: float, max_chord: float, max_days: int, capacity: int
) -> DataFrame:
    """Return the edges (``src``, ``dst``) between nodes that have at least one linked pair of members."""
    pairs = _pair_neighbouring_cells(
        collect_cell_members(members, _CELL_KEYS, cell_size, capacity, "member"),
        next_period=max_days > 0,
    )
    edge_dfs = []
    while True:
        compared = _compare_cell_pairs(pairs, cell_size, max_chord, max_days)
        results, n_unresolved = stage_with_metric(
            compared, F.expr("count_if(crowded AND NOT linked)")
        )
        edge_dfs.append(results.where("linked").select("src", "dst"))
        if not n_unresolved:
            return union_all(edge_dfs)
        unresolved = results.where("crowded AND NOT linked").join(
            edge_dfs[-1], ["src", "dst"], "left_anti"
        )
        cell_size /= SUBDIVISION_FACTOR
        members = _subdivide_cells(members, unresolved, cell_size)
        subcells = stage(
            collect_cell_members(
                members, ["parent", *_CELL_KEYS], cell_size, capacity, "member"
            )
        )
        a_subcells, b_subcells = (
            subcells.selectExpr(f"parent AS {side}_parent", f"struct(*) AS {side}")
            for side in "ab"
        )
        a_joined = salted_join(
            unresolved, a_subcells, ["a_parent"], ["b_parent"], "inner"
        )
        pairs = salted_join(
            a_joined, b_subcells, ["b_parent"], ["a.period", "a.cell"], "inner"
        )
        pairs = pairs.where(F.abs(F.col("a.period") - F.col("b.period")) <= max_days)


def _pair_neighbouring_cells(cells: DataFrame, next_period: bool) -> DataFrame:
    """Self-join the cells into unique candidate pairs (``a``, ``b``) that may be close enough to be linked."""

    def block_key(cell_col: str, offset: int) -> Column:
        return geo.build_xyz_struct(
            lambda axis: F.shiftright(F.col(cell_col)[axis] + offset, _BLOCK_BITS)
        )

    right = cells.select(
        block_key("cell", 0).alias("block"), "period", F.struct("*").alias("b")
    )
    periods = F.explode(F.sequence("period", F.col("period") + int(next_period)))
    left = cells.select(periods.alias("period"), F.struct("*").alias("a"))
    left = explode_cell_range(
        left, "block", block_key("a.cell", -_MAX_STEPS), block_key("a.cell", _MAX_STEPS)
    )
    return left.join(right, ["block", "period"]).where(
        "a.period < b.period OR a.cell < b.cell"
    )


def _compare_cell_pairs(
    pairs: DataFrame, cell_size: float, max_chord: float, max_days: int
) -> DataFrame:
    """For each cell pair in range, flag whether any collected members are ``linked`` and either cell is ``crowded``."""

    def is_linked(a: Column, b: Column) -> Column:
        return (F.abs(a["day"] - b["day"]) <= max_days) & (
            geo.chord(a["point"], b["point"]) <= max_chord
        )

    return pairs.where(
        geo.cell_to_cell_distance(F.col("a.cell"), F.col("b.cell"), cell_size)
        <= max_chord
    ).select(
        F.col("a.node").alias("src"),
        F.col("b.node").alias("dst"),
        *(
            F.struct(*(f"{side}.{key}" for key in _CELL_KEYS)).alias(f"{side}_parent")
            for side in "ab"
        ),
        (F.col("a.crowded") | F.col("b.crowded")).alias("crowded"),
        F.exists(
            "a.members", lambda a: F.exists("b.members", lambda b: is_linked(a, b))
        ).alias("linked"),
    )


def _subdivide_cells(
    members: DataFrame, unresolved: DataFrame, cell_size: float
) -> DataFrame:
    """Reassign the members of unresolved cell pairs to smaller cells, keeping the previous cell as ``parent``.

    Subdivided cells use one-day periods, so cells that are too far apart in time are never compared.
    """
    parents = unresolved.select(
        F.explode(F.array("a_parent", "b_parent")).alias("parent")
    )
    subcell_cols = {
        "period": F.col("member.day").cast("long"),
        "cell": geo.to_grid_cell(F.col("member.point"), cell_size),
    }
    keyed_members = members.select(
        F.struct(*_CELL_KEYS).alias("parent"), "node", "member"
    )
    return stage(
        salted_join(
            keyed_members, parents.distinct(), ["parent"], ["member"], "inner"
        ).withColumns(subcell_cols)
    )
