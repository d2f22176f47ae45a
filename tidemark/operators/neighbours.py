"""Exact k-nearest-neighbour search within a radius.

Each origin is joined to the few grid cells within its search radius. A normal cell provides all its targets. A
crowded cell provides enough of them to shrink the radius, and the search continues in the subcells still in range.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import geo
from tidemark.operators.cells import (
    CELL_CAPACITY,
    SUBDIVISION_FACTOR,
    explode_cell_range,
    collect_cell_members,
)
from tidemark.operators.relational import top_n_per_group, union_all
from tidemark.operators.skew import salted_join
from tidemark.scratch import stage, stage_with_metric


def find_nearest_neighbours(
    origins: DataFrame,
    targets: DataFrame,
    k: int,
    radius_km: float,
    capacity: int = CELL_CAPACITY,
    by: Sequence[str] = (),
) -> DataFrame:
    """Find the ``k`` nearest targets within the radius of each origin, breaking ties by lowest target ID.

    Both inputs need a unique ``id`` and a ``point``. Returns the origin's ``id`` and ``point``, a 1-based
    ``rank``, the full ``target`` row as a struct, and the great-circle ``distance_km``. If ``by`` is given,
    each group of those columns is searched independently, and the columns are included in the output.
    """
    max_chord = geo.arc_to_chord_km(radius_km)
    point = F.col("point")
    cell_size = 2 * max_chord
    queries = origins.select(*by, "id", "point", F.lit(max_chord).alias("reach"))
    searches = explode_cell_range(
        queries,
        "cell",
        geo.to_grid_cell(point, cell_size, -max_chord),
        geo.to_grid_cell(point, cell_size, max_chord),
    )
    members = targets.select(*by, F.struct("*").alias("member"))

    candidates = []
    while True:
        indexed_targets = members.withColumn(
            "cell", geo.to_grid_cell(F.col("member.point"), cell_size)
        )
        cells = collect_cell_members(
            indexed_targets, [*by, "cell"], cell_size, max(capacity, k), "member.id"
        )
        cell_results, n_crowded = stage_with_metric(
            _search_cells(searches, cells, k, cell_size, by), F.count_if("crowded")
        )
        candidates.append(
            cell_results.where("NOT crowded").select(
                *by, "id", "point", F.inline("closest")
            )
        )
        if not n_crowded:
            break
        cell_size /= SUBDIVISION_FACTOR
        searches, members = _subdivide_searches(
            cell_results, indexed_targets, k, cell_size, by
        )

    ranked = top_n_per_group(
        union_all(candidates), [*by, "id"], ["chord", "target_id"], k, rank="rank"
    )
    distance = geo.chord_to_arc_km(geo.chord(point, F.col("target.point")))
    return ranked.select(
        *by, "id", "point", "rank", "target", distance.alias("distance_km")
    )


def _search_cells(
    searches: DataFrame, cells: DataFrame, k: int, cell_size: float, by: Sequence[str]
) -> DataFrame:
    """For each origin and non-empty cell in range, return up to ``k`` of the cell's ``closest`` collected targets."""
    point, max_chord = F.col("point"), F.col("reach")

    def build_candidate(target: Column) -> Column:
        chord = (
            F.rint(geo.chord(point, target["point"]) / geo.RESOLUTION_KM)
            * geo.RESOLUTION_KM
        )
        return F.struct(
            chord.alias("chord"),
            target["id"].alias("target_id"),
            target.alias("target"),
        )

    in_range = F.filter(
        F.transform("members", build_candidate),
        lambda candidate: candidate["chord"] <= max_chord,
    )
    pruned_searches = searches.where(
        geo.point_to_cell_distance(point, F.col("cell"), cell_size) <= max_chord
    )
    return salted_join(
        pruned_searches, cells, [*by, "cell"], spread_by=["id"], how="inner"
    ).select(
        *by,
        "id",
        "point",
        "reach",
        "cell",
        "crowded",
        F.slice(F.sort_array(in_range), 1, k).alias("closest")
    )


def _subdivide_searches(
    cell_results: DataFrame,
    indexed_targets: DataFrame,
    k: int,
    cell_size: float,
    by: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Split searches of crowded cells into subcell searches, and return them with the remaining candidate targets."""
    origin_keys = [*by, "id"]
    cell_keys = [*by, "cell"]
    # Any k targets give an upper bound on the distance to the kth nearest, so the radius can shrink at each level.
    kth_distance = F.get("closest", k - 1)["chord"] + geo.RESOLUTION_KM
    search_radii = cell_results.groupBy(origin_keys).agg(
        F.min(F.least("reach", kth_distance)).alias("reach")
    )
    pending = cell_results.where("crowded").select(*origin_keys, "point", "cell")
    # Subdividing cannot separate targets at the same point, but only the k lowest IDs can be in the result.
    candidates = top_n_per_group(
        indexed_targets, [*by, "member.point"], ["member.id"], k
    )
    remaining_targets = stage(
        salted_join(
            candidates,
            pending.select(cell_keys).distinct(),
            cell_keys,
            ["member"],
            "inner",
            probe=indexed_targets,
        )
    )
    subcells = remaining_targets.select(
        *cell_keys, geo.to_grid_cell(F.col("member.point"), cell_size).alias("part")
    ).distinct()
    searches = salted_join(
        pending.join(search_radii, origin_keys),
        subcells,
        cell_keys,
        ["id"],
        "inner",
        probe=pending,
    )
    return searches.selectExpr(
        *origin_keys, "point", "reach", "part AS cell"
    ), remaining_targets.select(*by, "member")
