"""Dealing items into shards of equal weight with a k-d tree over their metadata.

A node of the tree is split along its widest dimension at the weighted median:
the place where the left side has its share of the weight. All nodes of a level
are split together. Medians come from histograms that all partitions add up, so
no node's items ever meet in one task, and what reaches Spark's driver is
bounded by the number of shards.

Items in the cell of the histogram where the median lies go left or right by
group, so that groups stay whole. Only a group that is heavy against a shard is
divided, item by item.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.llm.scratch import written

#: Cells of a level's histograms together, and at least for each node.
CELLS, LEAST_CELLS = 1 << 16, 256
#: A side may miss its share by this part of a shard before a group is divided.
TOLERANCE = 0.01
#: Items numbered together when slots are given.
_RUN_BITS = 16
_CUTS = ("node int, dim int, low double, width double, value int, groups int, more_groups array<int>, "
         "divided int, items int, more_items array<int>, leaves int")


def _part(weights: np.ndarray, goal: float) -> tuple[int, list[int], float]:
    """Cells that together weigh about a goal: those below a number, and some more; also what is missing.

    After the cells in order, the heaviest that still fit are taken, then one more if that is nearer.
    """
    total = np.cumsum(weights)
    first = int(np.searchsorted(total, goal, side="right"))
    missing = goal - (total[first - 1] if first else 0)
    more = []
    for cell in first + np.argsort(-weights[first:], kind="stable"):
        if 0 < weights[cell] <= missing:
            more.append(int(cell))
            missing -= weights[cell]
    left = np.setdiff1d(first + np.flatnonzero(weights[first:]), more)
    if len(left):
        least = int(left[weights[left].argmin()])
        if weights[least] - missing < missing:
            more.append(least)
            missing -= weights[least]
    return first, more, missing


def _histograms(rows: DataFrame, cell: Column, cells: int) -> dict[int, np.ndarray]:
    """Each node's weight by cell, added up across partitions."""
    found: dict[int, np.ndarray] = {}
    for node, at, weight in rows.groupBy("node", cell.alias("cell")).agg(F.sum("weight")).collect():
        found.setdefault(node, np.zeros(cells))[at] = weight
    return found


def _split(items: DataFrame, dims: int, leaves: dict[int, int], scale: np.ndarray) -> tuple[DataFrame, dict[int, int]]:
    """Split all nodes of a level that have several leaves; a node n has the children 2n and 2n + 1."""
    spark, cells = items.sparkSession, max(LEAST_CELLS, CELLS // len(leaves))
    extents = items.groupBy("node").agg(F.sum("weight"), *(f(F.col("at")[d]) for d in range(dims) for f in (F.min, F.max)))
    cuts = {}
    for node, weight, *ends in extents.collect():
        if leaves[node] > 1:
            low, high = np.array(ends, float).reshape(dims, 2).T
            dim = int(((high - low) / scale).argmax())
            cuts[node] = {"node": node, "dim": dim, "low": float(low[dim]),
                          "width": float(high[dim] - low[dim]) / cells or 1.0, "value": -1, "groups": 0,
                          "more_groups": [], "divided": -1, "items": 0, "more_items": [], "leaves": leaves[node],
                          "goal": weight * -(-leaves[node] // 2) / leaves[node],
                          "spare": TOLERANCE * weight / leaves[node]}
    names = [c.split()[0] for c in _CUTS.split(", ")]

    def cut() -> DataFrame:
        # As many rows as nodes: fewer than there are shards.
        table = spark.createDataFrame([tuple(c[n] for n in names) for c in cuts.values()], _CUTS)
        return items.join(F.broadcast(table), "node", "left")

    value = F.least(F.floor((F.get("at", F.col("dim")) - F.col("low")) / F.col("width")), F.lit(cells - 1)).cast("int")
    group = F.pmod(F.xxhash64("group"), F.lit(cells)).cast("int")
    item = F.pmod(F.xxhash64("place"), F.lit(cells)).cast("int")
    for node, weights in _histograms(cut().where("dim is not null"), value, cells).items():
        total = np.cumsum(weights)
        at = min(int(np.searchsorted(total, cuts[node]["goal"])), cells - 1)
        cuts[node]["value"] = at
        cuts[node]["goal"] -= total[at] - weights[at]
    for node, weights in _histograms(cut().where(value == F.col("value")), group, cells).items():
        own = cuts[node]
        own["groups"], own["more_groups"], missing = _part(weights, own["goal"])
        if abs(missing) > own["spare"]:
            # Undo a last cell that went too far, and divide the lightest one that is heavy enough.
            if missing < 0:
                missing += weights[own["more_groups"].pop()]
            taken = np.isin(np.arange(cells), own["more_groups"]) | (np.arange(cells) < own["groups"])
            own["divided"] = int(np.where(taken | (weights < missing), np.inf, weights).argmin())
            own["goal"] = missing
    if any(c["divided"] >= 0 for c in cuts.values()):
        for node, weights in _histograms(
                cut().where((value == F.col("value")) & (group == F.col("divided"))), item, cells).items():
            cuts[node]["items"], cuts[node]["more_items"], _ = _part(weights, cuts[node]["goal"])
    within = F.when(group == F.col("divided"), (item < F.col("items")) | F.array_contains("more_items", item)).otherwise(
        (group < F.col("groups")) | F.array_contains("more_groups", group))
    left = (value < F.col("value")) | ((value == F.col("value")) & within)
    node = F.when(F.col("dim").isNull() | left, 2 * F.col("node")).otherwise(2 * F.col("node") + 1)
    below = {2 * n: -(-m // 2) if m > 1 else 1 for n, m in leaves.items()}
    below |= {2 * n + 1: m // 2 for n, m in leaves.items() if m > 1}
    return written(cut().withColumn("node", node).select(*items.columns), "nodes"), below


def shard(items: DataFrame, weight: Column, dims: list[Column], group: Column, shards: int) -> DataFrame:
    """Add to each item its ``shard`` (from 0) and its ``slot`` there, gapless from 0.

    Nodes are split until each leaf holds the target, one part in ``shards`` of
    all weight. Items are alike in a leaf: ``dims`` are numbers that describe
    them. Items of a ``group`` that agree in all dimensions stay in one shard,
    unless that would put it more than about a hundredth off the target. An item
    is never divided, so one that outweighs the target makes its shard heavier.

    Null or NaN dimensions count as 0, null weights too; null groups form one
    group. Repeated rows are items of their own. Other columns stay, those named
    ``shard`` or ``slot`` are replaced. An empty table gives an empty one.
    """
    kept = [c for c in items.columns if c not in ("shard", "slot")]
    number = lambda c: F.coalesce(F.nanvl(c.cast("double"), F.lit(0.0)), F.lit(0.0))
    rows = written(items.select(
        F.struct(*kept).alias("item"), F.coalesce(weight, F.lit(0)).cast("double").alias("weight"),
        F.array(*map(number, dims)).alias("at"), group.alias("group"),
        F.monotonically_increasing_id().alias("place"), F.lit(1).alias("node")), "items")
    ends = rows.agg(*(F.max(F.col("at")[d]) - F.min(F.col("at")[d]) for d in range(len(dims)))).first()
    leaves = {1: shards}
    if ends[0] is not None:
        scale = np.array([e or 1.0 for e in ends])
        while max(leaves.values()) > 1:
            rows, leaves = _split(rows, len(dims), leaves, scale)
    numbers = rows.sparkSession.createDataFrame(list(zip(sorted(leaves), range(shards))), "node int, shard int")
    rows = rows.join(F.broadcast(numbers), "node").withColumn("run", F.shiftright("place", _RUN_BITS))
    before = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = rows.groupBy("shard", "run").agg(F.count("*").alias("n")).select(
        "shard", "run", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    own = F.row_number().over(Window.partitionBy("shard", "run").orderBy("place"))
    placed = rows.withColumn("own", own).join(runs, ["shard", "run"])
    return placed.select("item.*", "shard", (F.col("first") + F.col("own") - 1).alias("slot"))
