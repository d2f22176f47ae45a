"""Propagate labels from labelled points to their neighbours with a multi-source breadth-first search (BFS).

A point's ``wave`` is its BFS level: the number of hops on its shortest path from a labelled point. Two steps alternate
until the levels converge. An exact neighbour search advances every level by one hop, across partition boundaries and
at any point density. A local step then partitions space into tiles with a bounded number of points and runs the BFS to
completion within each tile. A long path therefore costs one iteration per tile it crosses rather than one per hop.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import geo
from tidemark.operators.cells import explode_cell_range
from tidemark.operators.components import connected_components
from tidemark.operators.neighbours import find_nearest_neighbours
from tidemark.operators.skew import salted_join
from tidemark.scratch import stage, stage_with_metric

POINTS_PER_TILE = 2_000

# Tiles are range partitions of the points, ordered by grid cube and then from south to north within each cube.
_RADII_PER_CUBE = 32
_UNREACHED = np.iinfo(np.int32).max


def propagate_labels(
    points_df: DataFrame, radius_km: float, points_per_tile: int = POINTS_PER_TILE
) -> DataFrame:
    """Assign labels to the (``id``, ``point``, ``label``) rows whose label is null.

    At each BFS level, a point takes the label of the nearest point within the radius that was labelled at an
    earlier level; ties go to the lowest id. Returns ``id``, ``label``, ``source_id`` and the 1-based ``wave`` for
    every unlabelled point. The last three are null for unreachable points.
    """
    points_df, n_unlabelled = stage_with_metric(
        points_df, F.expr("count_if(label IS NULL)")
    )
    unlabelled_df = points_df.where("label IS NULL").drop("label")
    nearest_labelled_df = find_nearest_neighbours(
        unlabelled_df, points_df.where("label IS NOT NULL"), 1, radius_km
    )
    first_wave_df = stage(
        nearest_labelled_df.selectExpr(
            "id", "target.label", "target.id AS source_id", "1 AS wave"
        )
    )

    waves = unlabelled_df.join(first_wave_df, "id", "left")
    n_updated = None
    while n_updated != 0:
        propagated_df = stage(
            _propagate_across_tiles(
                waves, radius_km, max(1, math.ceil(n_unlabelled / points_per_tile))
            )
        )
        waves, n_updated = stage_with_metric(
            _from_neighbours(propagated_df, radius_km), F.count_if("lowered")
        )
    return first_wave_df.unionByName(
        _inherit_root_labels(waves.where("wave IS DISTINCT FROM 1"), first_wave_df)
    )


def _propagate_across_tiles(
    waves: DataFrame, radius_km: float, n_tiles: int
) -> DataFrame:
    grid_cube = geo.to_grid_cell(F.col("point"), _RADII_PER_CUBE * radius_km)
    tiles_df = waves.select("id", "point", "wave").repartitionByRange(
        n_tiles, grid_cube, "point.z", "id"
    )
    # Apply a safety margin so that borderline distances are left to the exact neighbour search.
    safe_chord_km = geo.arc_to_chord_km(radius_km) - 4 * geo.RESOLUTION_KM
    return tiles_df.mapInArrow(
        partial(_propagate_within_tile, safe_chord_km), tiles_df.schema.toNullable()
    )


def _propagate_within_tile(
    reach: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if not (batches := list(batches)):
        return
    tile = pa.Table.from_batches(batches)
    positions = np.column_stack(tile["point"].flatten())
    waves = tile["wave"].fill_null(_UNREACHED).to_numpy().copy()
    current_wave = waves.min()
    while current_wave < _UNREACHED:
        candidate_indices = np.flatnonzero(waves > current_wave + 1)
        distances = np.linalg.norm(
            positions[candidate_indices, None] - positions[waves == current_wave],
            axis=2,
        )
        waves[candidate_indices[(distances <= reach).any(axis=1)]] = current_wave + 1
        current_wave = waves.min(where=waves > current_wave, initial=_UNREACHED)
    yield from tile.set_column(
        2, "wave", pa.array(waves, mask=waves == _UNREACHED)
    ).to_batches()


def _from_neighbours(waves: DataFrame, radius_km: float) -> DataFrame:
    """Set ``source_id`` to each point's nearest lowest-wave neighbour; ``lowered`` flags a decrease in its wave."""
    chord_km = geo.arc_to_chord_km(radius_km)
    point = F.col("point")
    reached_df = waves.where("wave IS NOT NULL").withColumnRenamed("wave", "earlier")
    covered_cells_df = explode_cell_range(
        reached_df,
        "cell",
        *(
            geo.to_grid_cell(point, 2 * chord_km, offset)
            for offset in (-chord_km, chord_km)
        ),
    )
    cell_waves_df = covered_cells_df.select("cell", "earlier").distinct()
    indexed_df = waves.withColumn("cell", geo.to_grid_cell(point, 2 * chord_km))
    queries_df = salted_join(
        indexed_df,
        cell_waves_df,
        ["cell"],
        ["id"],
        "inner",
        F.expr("wave IS NULL OR earlier < wave"),
    )
    neighbours_by_id = find_nearest_neighbours(
        stage(queries_df), reached_df, 1, radius_km, by=["earlier"]
    ).groupBy("id")
    best_df = neighbours_by_id.agg(
        F.expr("min(earlier) + 1 AS best"),
        F.expr("min_by(target.id, earlier) AS source_id"),
    )
    return waves.join(best_df, "id", "left").selectExpr(
        "id",
        "point",
        "least(best, wave) AS wave",
        "source_id",
        f"best < coalesce(wave, {_UNREACHED}) AS lowered",
    )


def _inherit_root_labels(
    remaining_df: DataFrame, first_wave_df: DataFrame
) -> DataFrame:
    """Give each point its root's label. The ``source_id`` edges form trees, each rooted at one first-wave point."""
    components_df = stage(
        connected_components(
            remaining_df.where("wave > 1").selectExpr("id AS src", "source_id AS dst")
        )
    )
    components_df = components_df.withColumnRenamed("node", "id")
    labels_df = salted_join(
        components_df,
        components_df.join(first_wave_df, "id").select("component", "label"),
        ["component"],
        ["id"],
    )
    return remaining_df.join(labels_df, "id", "left").select(first_wave_df.columns)
