"""A grid index for exact spatial searches whose cost does not grow with local point density.

Points are bucketed into cells, and each cell stores a bounded sample of its members. For most cells the
sample is complete. A ``crowded`` cell exceeds the capacity; its sample either resolves a query or narrows
it, and unresolved queries are repeated on a finer grid. No step compares all pairs in a dense cluster.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import geo
from tidemark.operators.relational import top_n_per_group

CELL_CAPACITY = 64

# Subdivisions per axis for a crowded cell. A power of two keeps the cell boundaries exact.
SUBDIVISION_FACTOR = 4


def collect_cell_members(
    points: DataFrame,
    keys: Sequence[str],
    cell_size_km: float,
    capacity: int,
    id_col: str,
) -> DataFrame:
    """Collect a sample of each cell's ``member`` values as ``members``, flagging cells over capacity as ``crowded``.

    Members are sampled by a hash of ``id_col`` so that they are spread across the cell. At the resolution limit,
    all members of a cell are treated as equidistant, so those with the smallest ``id_col`` represent the cell.
    """
    can_subdivide = cell_size_km > geo.RESOLUTION_KM
    sampled = top_n_per_group(
        points, keys, [F.xxhash64(id_col) if can_subdivide else id_col], capacity + 1
    )
    is_crowded = F.lit(can_subdivide) & (F.count("*") > capacity)
    return sampled.groupBy(*keys).agg(
        F.collect_list("member").alias("members"), is_crowded.alias("crowded")
    )


def explode_cell_range(
    df: DataFrame, output_col: str, min_cell: Column, max_cell: Column
) -> DataFrame:
    """Emit one row per cell in the bounding box from ``min_cell`` to ``max_cell``, with the cell in ``output_col``."""
    axis_cols = {axis: f"_{axis}" for axis in geo.AXES}
    for axis, axis_col in axis_cols.items():
        df = df.withColumn(
            axis_col, F.explode(F.sequence(min_cell[axis], max_cell[axis]))
        )
    return df.withColumn(
        output_col, geo.build_xyz_struct(lambda axis: F.col(axis_cols[axis]))
    ).drop(*axis_cols.values())
