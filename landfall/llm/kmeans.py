"""Exact k-means that leaves out most distances by geometric bounds.

Every vector carries a lower bound on its distance to all centroids but its
own. When centroids move, the bound must fall. For a ball around a cluster and
another centroid that moves from c to c', no vector x in the ball comes nearer
by more than |c' - c| times the cosine of the smallest angle at which x can be
seen from the middle of the move, measured from its direction. That is plane
geometry of three points and a radius, and usually far less than |c' - c|, or
nothing where the centroid moves away. Only vectors whose bound no longer
clears the distance to their own centroid are compared with all centroids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.scratch import written

#: Share by which bounds are eased so that rounding never hides a nearer centroid.
_SLACK = 1e-9
_STATE = "id long, vector array<bigint>, cluster int, distance long, other double"


def falls(old: np.ndarray, new: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """How much each cluster's lower bounds fall when the centroids move from old to new.

    ``radius`` is the largest distance of a cluster's vectors to its old centroid.
    """
    fall = np.zeros(len(old))
    for j in np.flatnonzero((old != new).any(axis=1)):
        move = new[j] - old[j]
        drift = np.linalg.norm(move)
        away = old - (old[j] + new[j]) / 2
        reach = np.maximum(np.linalg.norm(away, axis=1), 1e-300)
        angle = np.arccos(np.clip(away @ move / (reach * drift), -1, 1))
        spread = np.arcsin(np.minimum(radius / reach, 1))
        nearer = drift * np.clip(np.cos(np.maximum(angle - spread, 0)), 0, 1)
        nearer[radius >= reach] = drift
        nearer[j] = 0
        fall = np.maximum(fall, nearer)
    return fall


def assign(points: np.ndarray, centres: np.ndarray, cluster: np.ndarray | None = None,
           other: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest centroid of each integer vector, its squared distance, and a lower bound for all others.

    Vectors whose bound (``other``) clears the distance to the centroid they had stay there unscanned.
    """
    largest = max(np.abs(points).max(initial=0), np.abs(centres).max(initial=0))
    # Floating-point products are faster, and exact while sums stay below 2**53.
    exact = np.float64 if 4 * points.shape[1] * float(largest) ** 2 < 2 ** 53 else np.int64
    points, centres = points.astype(exact), centres.astype(exact)
    if cluster is None:
        cluster, other = np.zeros(len(points), np.int64), np.zeros(len(points))
        own, open_ = np.zeros(len(points), exact), np.arange(len(points))
    else:
        own = ((points - centres[cluster]) ** 2).sum(axis=1)
        open_ = np.flatnonzero(np.sqrt(own.astype(np.float64)) * (1 + _SLACK) + _SLACK >= other)
        cluster, other = cluster.copy(), other.copy()
    if len(open_):
        some = points[open_]
        square = (some ** 2).sum(axis=1)[:, None] - 2 * (some @ centres.T) + (centres ** 2).sum(axis=1)
        rows, best = np.arange(len(some)), square.argmin(axis=1)
        cluster[open_], own[open_] = best, square[rows, best]
        rest = square.astype(np.float64)
        rest[rows, best] = np.inf
        other[open_] = np.sqrt(rest.min(axis=1))
    return cluster, own.astype(np.int64), other


def _assigned(state: DataFrame, centres: np.ndarray, fall: np.ndarray | None) -> DataFrame:
    """All vectors at their nearest centroid, with the bounds that the next move starts from."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch["vector"].flatten().to_numpy().reshape(-1, centres.shape[1])
            before = ()
            if fall is not None:
                cluster = batch["cluster"].to_numpy()
                before = cluster, batch["other"].to_numpy() * (1 - _SLACK) - fall[cluster]
            cluster, distance, other = assign(points, centres, *before)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["vector"], pa.array(cluster, pa.int32()), pa.array(distance), pa.array(other)],
                ["id", "vector", "cluster", "distance", "other"])

    return state.mapInArrow(run, _STATE)


def cluster(vectors: DataFrame, starts: list[list[int]], rounds: int) -> tuple[DataFrame, DataFrame]:
    """Cluster integer vectors (id, vector) around given starts, exactly.

    Each round assigns every vector to the nearest centroid (of equally near ones
    the first) and then moves each centroid to its vectors' mean, rounded down;
    one without vectors stays. Vectors are assigned once more at the end. Squared
    distances must fit 63 bits.

    Returns (id, cluster, distance), the distance squared, and (cluster, centre).
    Repeated rows and ids each count. Vectors that are null, hold nulls or differ
    in length from the starts are left out, as are other columns. Without starts
    both results are empty.
    """
    spark = vectors.sparkSession
    dims = len(starts[0]) if starts else 0
    centres = np.array(starts, np.int64).reshape(len(starts), dims)
    whole = (F.size("vector") == dims) & F.forall("vector", lambda x: x.isNotNull()) & F.lit(bool(starts))
    state = vectors.where(whole).select(F.col("id").cast("long"), F.col("vector").cast("array<bigint>"))
    if starts:
        state = written(_assigned(state, centres, None), "clusters")
        for _ in range(rounds):
            sums = state.groupBy("cluster").agg(
                F.count("*"), F.max("distance"), *(F.sum(F.col("vector")[d]) for d in range(dims))).collect()
            moved, radius = centres.copy(), np.zeros(len(centres))
            for number, count, far, *total in sums:
                moved[number] = [t // count for t in total]
                radius[number] = np.sqrt(far) * (1 + _SLACK)
            if (moved == centres).all():
                break
            fall = falls(centres.astype(float), moved.astype(float), radius) * (1 + _SLACK)
            state, centres = written(_assigned(state, moved, fall), "clusters"), moved
    else:
        state = state.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"))
    middle = spark.createDataFrame(list(enumerate(centres.tolist())), "cluster int, centre array<bigint>")
    return state.select("id", "cluster", "distance"), middle
