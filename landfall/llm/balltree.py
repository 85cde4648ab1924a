"""Exact search for the largest inner products with ball trees.

Each shard of candidates forms a tree of balls. A ball with centre c and radius
r holds no product with q above q.c + |q| r. Queries go down the tree together,
each into the ball with the higher bound first, and leave out every ball whose
bound is under their current k-th score.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame

from landfall.llm.vectors import Best, search

LEAF = 256


def _grow(points: np.ndarray, rows: np.ndarray, nodes: list) -> int:
    """Add a ball over some rows, and those below it; return its number."""
    own = points[rows]
    centre = own.mean(axis=0)
    away = np.linalg.norm(own - centre, axis=1)
    number = len(nodes)
    nodes.append(None)
    below = None
    if len(rows) > LEAF and away.max() > 0:
        far = own[away.argmax()]
        side = own @ (far - own[np.linalg.norm(own - far, axis=1).argmax()])
        order = np.argsort(side, kind="stable")
        half = len(rows) // 2
        below = _grow(points, rows[order[:half]], nodes), _grow(points, rows[order[half:]], nodes)
    nodes[number] = (centre, away.max(), rows, below)
    return number


def find(ids: np.ndarray, queries: np.ndarray, own: np.ndarray, points: np.ndarray, k: int) -> Best:
    """Search one shard for a block of queries; exact for integers with products under 2**53."""
    queries, points = queries.astype(np.float64), points.astype(np.float64)
    nodes: list = []
    _grow(points, np.arange(len(points)), nodes)
    centres = np.stack([n[0] for n in nodes])
    reach = np.linalg.norm(queries, axis=1)[:, None] * np.array([n[1] for n in nodes])
    bound = queries @ centres.T + reach
    bound += 1e-9 * (1 + np.abs(bound) + reach)  # rounding must not hide a candidate
    best = Best(len(ids), k)

    def visit(node: int, some: np.ndarray) -> None:
        some = some[bound[some, node] >= best.bar[some]]
        if not len(some):
            return
        _, _, rows, below = nodes[node]
        if below is None:
            score = queries[some] @ points[rows].T
            q, c = np.nonzero((score >= best.bar[some][:, None]) & (own[rows] != ids[some][:, None]))
            best.add(some[q], score[q, c], own[rows[c]])
            return
        left, right = below
        first = bound[some, left] >= bound[some, right]
        visit(left, some[first])
        visit(right, some)
        visit(left, some[~first])

    visit(0, np.arange(len(ids)))
    return best


def top_products(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """Each query's k highest inner products among all other vectors (id, vector), exactly."""
    return search(vectors, is_query, k, find)
