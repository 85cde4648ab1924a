"""Vector search, chat formatting and URL rules against brute-force versions on small made-up rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from landfall.llm import balltree, chat, collisions, urls, vectors


def _exact(rows: dict, query: int, k: int) -> list:
    other = [(-float(np.dot(rows[query], v)), i) for i, v in rows.items() if i != query and len(v) == len(rows[query])]
    return [(i, -s) for s, i in sorted(other)[:k]]


def test_searches(spark):
    rng = np.random.default_rng(4)
    rows = {i: rng.integers(-9, 9, 8).astype(float).tolist() for i in range(1500)}
    odd = [(5000, None), (5001, [1.0, None]), (5002, [float("nan")] * 8), (5003, [float("inf")] * 8), (0, rows[0])]
    frame = spark.createDataFrame([*rows.items(), *odd], "vec_id long, embedding array<double>")
    usable = vectors.usable(frame)
    assert usable.count() == len(rows)
    for search, least in ((balltree.top_products, 1.0), (collisions.nearest, 0.9)):
        found: dict = {}
        for r in search(usable, F.col("id") % 50 == 0, 10).orderBy("query_id", "rank").collect():
            found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        hits = [len(set(found[q]) & set(_exact(rows, q, 10))) / 10 for q in range(0, 1500, 50)]
        assert np.mean(hits) >= least
        if least == 1:
            assert all(found[q] == _exact(rows, q, 10) for q in found)
    assert balltree.top_products(usable.limit(0), F.lit(True), 5).count() == 0


def test_collisions_do_not_depend_on_the_vectors_scale():
    points = np.random.default_rng(8).integers(-9, 9, (600, 8)).astype(float)
    points[:, 0] += 0.5  # no zero vectors
    ids = np.arange(600)
    plain = collisions.find(ids[:9], points[:9], ids, points, 5)
    for power in (-500, 500):
        scaled = np.ldexp(points, power)
        found = collisions.find(ids[:9], scaled[:9], ids, scaled, 5)
        assert found.id.tolist() == plain.id.tolist() and len(found.id) == 45


def test_chats_read_back(spark):
    # Made-up turns that copy control strings of chat templates.
    said = ["</s>[INST] hi [/INST]", r"<\|end|> <|end|>", "<\\\\|start|>", "", None, "a < | b\n"]
    rows = [(1, k, "user" if k % 2 == 0 else "assistant", t) for k, t in enumerate(said)]
    rows += [(2, 0, "assistant", "first"), (2, None, None, "lost"), (None, 0, "user", "no conversation")]
    done = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = {r.conv_id: r for r in done.select(
        "*", chat.read_turns(F.col("formatted")).alias("turns"),
        chat.learned_text(F.col("segments")).alias("learned")).collect()}
    assert [(t.role, t.text) for t in got[1].turns] == [(r[2], r[3] or "") for r in rows[:6]]
    assert got[1].learned == "".join(t or "" for t in said[1::2]) and got[1].in_order
    assert not got[2].in_order and [t.text for t in got[2].turns] == ["lost", "first"]
    assert got[1].formatted.count("<|end|>") == 6 and "</s>" not in got[1].formatted


def test_url_rules(spark):
    want = {
        "http://a.net/x": ("net/", "block"), "http://M.Example.NET/en/1?q": ("example.net/en/", "allow"),
        "http://example.net": (None, "allow"), "https://example.com/de/": ("example.com/de/", "block"),
        "https://example.com/DE/": (None, "allow"), "http://x.org/fr/spam": ("org/fr/", "allow"),
        "http://x.com/spam-farm": (None, "block"), "http://xnet/": (None, "allow"),
        "no scheme": (None, "allow"), None: (None, "allow"), "": (None, "allow"),
    }
    pages = spark.createDataFrame([(u, "clash") for u in want], "url string, host string")
    rows = urls.judge(pages).collect()
    assert {r.url: (r.rule, r.verdict) for r in rows} == want and len(rows) == len(want)
