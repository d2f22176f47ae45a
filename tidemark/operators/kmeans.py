"""K-means over a few shares, with the same answer however the rows are partitioned.

MLlib's k-means samples its first centres per partition, so its segments change with the cluster's size.
Here the first centres come from a coarse grid of the data, and all sums are whole numbers.
"""

import logging
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.scratch import checkpoint

log = logging.getLogger(__name__)

MAX_GRID_CELLS = 20_000
N_RESTARTS = 8
MAX_ITERATIONS = 30

# Passes over the rows end when no centre moves by more than this.
TOLERANCE = 0.002

_FIXED_POINT_SCALE = 10**6


def with_segments(rows: DataFrame, shares: Sequence[str], k: int) -> DataFrame:
    """Add ``segment``, from 0 to ``k - 1`` in order of the centres' sums. ``shares`` lie between 0 and 1."""
    rows = checkpoint(rows)
    steps = int(MAX_GRID_CELLS ** (1 / len(shares))) - 1
    means, sizes = _compute_group_means(
        rows, shares, F.struct(*(F.floor(F.col(share) * steps) for share in shares))
    )
    if not len(sizes):
        return rows.withColumn("segment", F.lit(0))
    centres = _initialize_centroids(means, sizes, k)
    for _ in range(MAX_ITERATIONS):
        previous, (centres, _) = centres, _compute_group_means(
            rows, shares, _nearest_centroid(shares, centres)
        )
        if (
            centres.shape == previous.shape
            and np.abs(centres - previous).max() <= TOLERANCE
        ):
            break
    else:
        log.warning(
            "The centres of the segments still moved in the last of %d passes",
            MAX_ITERATIONS,
        )
    return rows.withColumn(
        "segment", _nearest_centroid(shares, centres[np.argsort(centres.sum(axis=1))])
    )


def _compute_group_means(
    rows: DataFrame, shares: Sequence[str], group: Column
) -> tuple[np.ndarray, np.ndarray]:
    """Mean point and size of each group, in group order. There are ``GRID_CELLS`` groups at most."""
    sums = [
        F.expr(f"sum(bigint(rint({share} * {_FIXED_POINT_SCALE})))") for share in shares
    ]
    groups = sorted(rows.groupBy(group).agg(F.count("*"), *sums).collect())
    totals = np.array([row[1:] for row in groups], dtype=float).reshape(
        -1, len(shares) + 1
    )
    return totals[:, 1:] / totals[:, :1] / _FIXED_POINT_SCALE, totals[:, 0]


def _nearest_centroid(shares: Sequence[str], centres: np.ndarray) -> Column:
    distances = (
        " + ".join(f"pow({s} - {c}D, 2)" for s, c in zip(shares, centre))
        for centre in centres.tolist()
    )
    candidates = ", ".join(
        f"struct({distance} AS distance, {i} AS i)"
        for i, distance in enumerate(distances)
    )
    return F.expr(f"array_min(array({candidates})).i")


def _initialize_centroids(
    points: np.ndarray, weights: np.ndarray, k: int
) -> np.ndarray:
    """The best of several weighted k-means++ runs on the grid's cells."""
    random = np.random.default_rng(0)

    def distances(centres: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centres) ** 2).sum(axis=2)

    def run() -> np.ndarray:
        centres, odds = points[:0], weights
        while len(centres) < k and odds.any():
            centres = np.vstack([centres, random.choice(points, p=odds / odds.sum())])
            odds = weights * distances(centres).min(axis=1)
        for _ in range(MAX_ITERATIONS):
            owner = distances(centres).argmin(axis=1)
            centres = np.array(
                [
                    np.average(points[owner == i], 0, weights[owner == i])
                    for i in np.unique(owner)
                ]
            )
        return centres

    return min(
        (run() for _ in range(N_RESTARTS)),
        key=lambda centres: weights @ distances(centres).min(axis=1),
    )
