"""Company graphs, late deliveries and sketches against brute-force answers."""

from __future__ import annotations

import datetime as dt

import pytest

from landfall import jobs
from landfall.operators import graph
from tests.reference import duck


def _brute_roots(rows):
    nodes = {r[0] for r in rows if r[0] is not None}
    parents = {}
    for node, parent in rows:
        if node is None or parent is None or parent == node or parent not in nodes:
            continue
        parents[node] = min(parents.get(node, parent), parent)
    out = {}
    for n in nodes:
        seen, cur, depth = {n}, n, 0
        while cur in parents:
            cur = parents[cur]
            depth += 1
            if cur in seen:
                out[n] = (None, None, True)
                break
            seen.add(cur)
        else:
            out[n] = (cur, depth, False)
    return out


def _brute_groups(rows):
    nodes = {r[0] for r in rows if r[0] is not None}
    adj = {}
    for a, b in rows:
        if a is None or b is None or a == b or b not in nodes:
            continue
        adj.setdefault(a, set()).add(b)
        adj.setdefault(b, set()).add(a)
    out = {}
    for start in adj:
        if start in out:
            continue
        comp, todo = set(), [start]
        while todo:
            n = todo.pop()
            if n in comp:
                continue
            comp.add(n)
            todo.extend(adj[n] - comp)
        for n in comp:
            out[n] = (min(comp), len(comp))
    return out


# Made-up companies: a chain, a two-cycle, a path into a cycle, a self-parent,
# an unknown parent, a null key and a repeated key with two parents.
EDGE_ROWS = [
    ("a", "b"), ("b", "c"), ("c", None), ("x", "y"), ("y", "x"), ("w", "x"),
    ("s", "s"), ("u", "nowhere"), (None, "a"), ("r", "c"), ("r", "b"), ("q", "r"),
]


def test_hierarchy_roots_on_made_up_companies(spark, tmp_path):
    df = spark.createDataFrame(EDGE_ROWS, "company_uuid string, parent_company_uuid string")
    got = {r[0]: tuple(r[1:]) for r in graph.hierarchy_roots(df, str(tmp_path / "h")).collect()}
    assert got == _brute_roots(EDGE_ROWS)


def test_duplicate_groups_on_made_up_companies(spark, tmp_path):
    df = spark.createDataFrame(EDGE_ROWS, "company_uuid string, duplicate_with_uuid string")
    got = {r[0]: tuple(r[1:]) for r in graph.duplicate_groups(df, str(tmp_path / "g")).collect()}
    assert got == _brute_groups(EDGE_ROWS)


@pytest.mark.parametrize("folder", ["medium", "odd"])
def test_company_graphs_on_stored_companies(spark, request, folder):
    root = request.getfixturevalue(folder)
    con = duck(root)
    parents = con.execute("SELECT company_uuid, parent_company_uuid FROM companies").fetchall()
    dups = con.execute("SELECT company_uuid, duplicate_with_uuid FROM companies").fetchall()
    roots = {r[0]: tuple(r[1:]) for r in jobs.company_hierarchy_roots(spark, root).collect()}
    groups = {r[0]: tuple(r[1:]) for r in jobs.duplicate_company_groups(spark, root).collect()}
    assert roots == _brute_roots(parents)
    assert groups == _brute_groups(dups)


def test_late_deliveries_against_all_pairs(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    rows = duck(root).execute("""
        SELECT string_split(path, '/')[-3] AS app, string_split(path, '/')[-2] AS delivery,
               min(modified_at) AS arrived
        FROM landing_files WHERE zone = 'landing' GROUP BY ALL""").fetchall()

    def order(name):
        t = name.split("_")
        try:
            day = dt.datetime.strptime(t[2], "%d%m%Y").date() if t[2].isdigit() and len(t[2]) == 8 else None
        except ValueError:
            day = None

        def num(s):
            return int(s) if s.isdigit() else None

        return ((day is None, day or dt.date.min), (num(t[3]) is None, num(t[3]) or 0),
                (num(t[-1]) is None, num(t[-1]) or 0), name)

    named = [(a, d, arr) for a, d, arr in rows if len(d.split("_")) >= 4]
    want = {}
    for a, d, arr in named:
        table = d.split("_")[1].replace("-", "")
        newer = [1 for a2, d2, arr2 in named
                 if a2 == a and d2.split("_")[1].replace("-", "") == table
                 and order(d2) > order(d) and arr2 < arr]
        if newer:
            want[(a, d)] = len(newer)
    got = {(r["app"], r["delivery"]): r["newer_count"]
           for r in jobs.late_deliveries(spark, root).collect()}
    assert got == want


def test_approx_column_distinct_within_five_percent(spark, medium):
    con = duck(medium)
    cols = [d[0] for d in con.execute("SELECT * FROM equipment LIMIT 0").description]
    exact = {c: con.execute(f"SELECT count(DISTINCT {c}) FROM equipment").fetchone()[0] for c in cols}
    got = {r["column_name"]: r["approx_distinct"]
           for r in jobs.approx_column_distinct(spark, medium).collect()}
    assert set(got) == set(cols)
    for c in cols:
        assert abs(got[c] - exact[c]) <= 0.05 * exact[c], c


def test_epoch_quartiles_rank_within_one_percent(spark, medium):
    con = duck(medium)
    for r in jobs.approx_epoch_quantiles(spark, medium).collect():
        values = sorted(v[0] for v in con.execute(
            f"SELECT {r['column_name']} FROM equipment WHERE {r['column_name']} IS NOT NULL").fetchall())
        n = len(values)
        for q, got in ((0.25, r["p25"]), (0.5, r["p50"]), (0.75, r["p75"])):
            ranks = [i for i, v in enumerate(values, start=1) if v == got]
            assert ranks and min(abs(i - q * n) for i in ranks) <= 0.01 * n + 1


def test_top_and_heavy_keys(spark, medium):
    top = jobs.top_changed_keys(spark, medium).collect()
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))
    counts = [r["lines"] for r in top]
    assert counts == sorted(counts, reverse=True)
    heavy = {r["own_resource_uuid"]: r["approx_lines"]
             for r in jobs.approx_top_changed_keys(spark, medium).collect()}
    assert top[0]["own_resource_uuid"] in heavy
    assert heavy[top[0]["own_resource_uuid"]] == top[0]["lines"]


def test_sample_is_seeded_and_near_one_percent(spark, data_dir):
    from landfall.plans.deliveries import Lake
    from landfall.sources import datalines as DL

    lake = Lake(spark, f"{data_dir}/sf0.1")
    population = lake.file_lines.join(DL.data_files(lake.landing_files).select("file_id"),
                                      "file_id").count()
    first = sorted(map(tuple, DL.sample_lines(lake.landing_files, lake.file_lines, 0.01, 7).collect()))
    again = sorted(map(tuple, DL.sample_lines(lake.landing_files, lake.file_lines.repartition(5),
                                              0.01, 7).collect()))
    other = sorted(map(tuple, DL.sample_lines(lake.landing_files, lake.file_lines, 0.01, 8).collect()))
    assert first == again
    assert first != other
    sd = (population * 0.01 * 0.99) ** 0.5
    assert abs(len(first) - 0.01 * population) <= 4 * sd
