"""Clustering, sharding and ranked search against plain versions, on small made-up rows."""

from __future__ import annotations

import collections
import math
import re

import numpy as np
from pyspark.sql import functions as F

from landfall.llm import kmeans, lexical, sharding


def _plain_clusters(points: np.ndarray, centres: np.ndarray, rounds: int):
    for last in range(rounds, -1, -1):
        square = ((points[:, None] - centres) ** 2).sum(axis=2)
        near = square.argmin(axis=1)
        for c in set(near) if last else ():
            centres[c] = points[near == c].sum(axis=0) // (near == c).sum()
    return near.tolist(), square.min(axis=1).tolist(), centres.tolist()


def test_clusters_equal_a_plain_version(spark):
    rng = np.random.default_rng(4)
    for size in (40, 3_000_000):  # the larger numbers need whole-number arithmetic
        spots = rng.integers(-size, size, (12, 5))
        points = spots[rng.integers(0, 12, 900)] + rng.integers(-size // 4, size // 4, (900, 5))
        points[100:400] = points[0]  # a third of the rows is one vector
        rows = [(i, p.tolist()) for i, p in enumerate(points)]
        odd = [(5000, None), (5001, [1, 2]), (5002, [1, None, 3, 4, 5])]
        table = spark.createDataFrame(rows + odd, "id long, vector array<long>").withColumn("cluster", F.lit("clash"))
        starts = [points[0].tolist(), points[0].tolist(), *points[400:407].tolist()]
        found, centres = kmeans.cluster(table, starts, 6)
        near, square, middle = _plain_clusters(points, np.array(starts), 6)
        assert sorted(map(tuple, found.collect())) == list(zip(range(900), near, square))
        assert [r.centre for r in centres.orderBy("cluster").collect()] == middle
    assert kmeans.cluster(table, [], 3)[0].count() == kmeans.cluster(table.limit(0), starts, 3)[0].count() == 0


def test_lower_bounds_fall_enough_but_by_less_than_the_move():
    rng = np.random.default_rng(8)
    less = 0
    for _ in range(300):
        old = rng.normal(size=(2, 3)) * 5
        new = old + np.array([[0, 0, 0], rng.normal(size=3)])
        inside = rng.normal(size=(200, 3))
        inside *= 2 * rng.random((200, 1)) / np.linalg.norm(inside, axis=1)[:, None]
        fall = kmeans.falls(old, new, np.array([2.0, 0.0]))[0]
        to = lambda c: np.linalg.norm(old[0] + inside - c, axis=1)
        assert (to(old[1]) - to(new[1]) <= fall + 1e-9).all()
        less += fall < 0.9 * np.linalg.norm(new[1] - old[1])
    assert less > 100


def test_shards_weigh_the_same_and_keep_groups(spark):
    rng = np.random.default_rng(2)
    rows = [(i, int(w), int(g), float(g % 97), float(g % 7)) for i, (w, g) in enumerate(
        zip(rng.integers(1, 400, 6000), rng.integers(0, 3000, 6000)))]
    rows += [(9000 + i, 300, 1, 1.0, 1.0) for i in range(2500)]  # one group outweighs several shards
    rows += [(None, None, None, None, None), (None, None, None, None, float("nan"))]
    items = spark.createDataFrame(rows, "item long, weight long, g long, a double, b double").withColumn(
        "slot", F.lit("clash")).withColumn("node", F.lit("stays"))
    columns = F.col("weight"), [F.col("a"), F.col("b")], F.col("g")
    for shards in (1, 7, 16):
        placed = sharding.shard(items, *columns, shards).collect()
        assert len(placed) == len(rows) and {r.node for r in placed} == {"stays"}
        weights, slots, homes = collections.Counter(), collections.defaultdict(list), collections.defaultdict(set)
        for r in placed:
            weights[r.shard] += r.weight or 0
            slots[r.shard].append(r.slot)
            homes[r.g].add(r.shard)
        assert set(weights) == set(range(shards))
        mean = sum(weights.values()) / shards
        assert all(abs(w - mean) < 0.04 * mean for w in weights.values())
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
        assert all(len(h) == 1 for g, h in homes.items() if g != 1)
    assert sharding.shard(items.limit(0), *columns, 4).count() == 0


def test_ranking_equals_scores_of_all_documents(spark):
    rng = np.random.default_rng(6)
    words = [f"w{i}" for i in range(60)] + ["Über", "日本", "ÉTÉ", "x9"]
    share = 1 / np.arange(1, len(words) + 1)
    text = lambda n: " ".join(rng.choice(words, n, p=share / share.sum()))
    texts = [text(n) for n in rng.integers(1, 60, 500)] + [text(20_000), None, "", "?!", "W1\x00w1-W1"] + ["w3 w4 w5"] * 300
    asked = [(1, text(12)), (2, "w3, w4"), (3, None), (4, "unheard of"), (5, "日本 über Über"), (2, "w9"), (None, "X9!")]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").withColumn("terms", F.lit(1))
    items = spark.createDataFrame(asked, "item_id long, text string")

    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or ""))
    held = [collections.Counter(terms(t)) for t in texts]
    n, every, words = sum(map(bool, held)), sum(c.total() for c in held), collections.Counter(t for c in held for t in c)
    wanted = collections.defaultdict(set)
    for item, t in asked:
        wanted[item] |= set(terms(t))
    want = set()
    for item, own in wanted.items():
        scores = []
        for doc, c in enumerate(held):
            m = 50 + 50 * c.total() * n // every
            scores.append((-sum(math.floor(1000 * math.log((2 * n + 2) / (2 * words[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                                for t in own if c[t]), doc))
        want |= {(item, k, doc, -s) for k, (s, doc) in enumerate(sorted(scores)[:20], 1) if s}
    assert {tuple(r) for r in lexical.search(docs.repartition(3), items, 20).collect()} == want
    for some, others in ((docs.limit(0), items), (docs, items.limit(0))):
        assert lexical.search(some, others, 20).count() == 0


def test_best_of_lists_with_many_ties():
    rng = np.random.default_rng(1)
    for _ in range(200):
        size, lists, total = 700, [], np.zeros(700, int)
        for _ in range(4):
            docs = rng.permutation(size)[:rng.integers(1, size)]
            parts = np.sort(rng.integers(1, rng.integers(2, 9), len(docs)))[::-1]
            total[docs] += parts
            lists.append((docs, parts))
        ids = rng.permutation(size) - 300
        order = np.lexsort((ids, -total))[:9]
        docs, scores = lexical.best(lists, size, ids, 9)
        assert docs.tolist() == order.tolist() and scores.tolist() == total[order].tolist()
