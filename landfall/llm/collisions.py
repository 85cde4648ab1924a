"""Approximate nearest neighbours by counting hash collisions.

Every hash is one random projection, kept as a sorted array. A query opens a
window around its own projection in each array; a vector in the window
collides. Windows widen together, as if hashed anew with wider buckets, until
enough vectors have collided in enough arrays, and these are compared exactly.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame

from landfall.llm.vectors import Best, search

HASHES = 64
#: Share of the arrays in which a vector must collide to be compared.
THRESHOLD = 0.6
#: Windows widen until this share of a shard, and this many vectors more, are compared.
COMPARED = 0.3
LEAST_COMPARED = 100
FIRST_WINDOW, WIDER = 0.8, 1.15
SEED = 11


def _near_one(rows: np.ndarray, axis: int | None) -> np.ndarray:
    """Scale all rows together, or each by itself, to a largest component between a half and one.

    Powers of two change no digit of a component.
    """
    _, exponent = np.frexp(np.abs(rows).max(axis=axis, keepdims=True))
    return np.ldexp(rows, -exponent)


def find(ids: np.ndarray, queries: np.ndarray, own: np.ndarray, points: np.ndarray, k: int) -> Best:
    """Search one shard for a block of queries, for the largest inner products.

    One more dimension gives all vectors the length of the longest, so that the
    nearest by distance are those with the largest product. Vectors are hashed on
    a scale near one, as squares of very large or small components leave the
    range of doubles.
    """
    queries, points = queries.astype(np.float64), points.astype(np.float64)
    scaled, asked = _near_one(points, None), _near_one(queries, 1)
    norms = np.linalg.norm(scaled, axis=1)
    longest = norms.max()
    raised = np.column_stack([scaled, np.sqrt(np.maximum(longest ** 2 - norms ** 2, 0))]) / longest
    lines = np.random.default_rng(SEED).standard_normal((raised.shape[1], HASHES))
    place = raised @ lines
    order = np.argsort(place, axis=0, kind="stable").T.copy()
    arrays = np.take_along_axis(place.T, order, axis=1)
    centre = asked @ lines[:-1] / np.linalg.norm(asked, axis=1)[:, None]
    enough, wanted = int(np.ceil(THRESHOLD * HASHES)), min(len(own), k + LEAST_COMPARED + int(COMPARED * len(own)))
    best = Best(len(ids), k)
    found, levels = [], []

    def window(level: int) -> tuple[np.ndarray, np.ndarray]:
        """Where every query's windows of a level begin and end in every array."""
        if level == len(levels):
            width = FIRST_WINDOW * WIDER ** level
            levels.append(tuple(
                np.stack([np.searchsorted(a, c + edge) for a, c in zip(arrays, centre.T)], axis=1).tolist()
                for edge in (-width, width)))
        return levels[level]

    for q in range(len(ids)):
        count = np.zeros(len(own), np.int64)
        level, inner = 0, None
        while True:
            low, high = (edge[q] for edge in window(level))
            if inner is None:
                fresh = [o[a:b] for o, a, b in zip(order, low, high)]
            else:
                fresh = [o[a:b] for o, a, b in zip(order, low, inner[0])]
                fresh += [o[a:b] for o, a, b in zip(order, inner[1], high)]
            count += np.bincount(np.concatenate(fresh), minlength=len(own))
            near = np.flatnonzero(count >= enough)
            if len(near) >= wanted:
                break
            level, inner = level + 1, (low, high)
        near = near[own[near] != ids[q]]
        score = points[near] @ queries[q]
        if len(near) > k:
            top = score >= np.partition(score, -k)[-k]
            near, score = near[top], score[top]
        found.append((np.full(len(near), q), score, own[near]))
    best.add(*(np.concatenate(x) for x in zip(*found)))
    return best


def nearest(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """About the k largest inner products of each query among all other vectors (id, vector).

    Every vector is indexed and every score is exact; zero vectors must be left out before.
    Equal scores are ranked by ascending id. Ids must be unique, as ``vectors.usable`` leaves them;
    an empty table gives no rows.
    """
    return search(vectors, is_query, k, find)
