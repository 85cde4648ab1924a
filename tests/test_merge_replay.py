"""The equipment replay against a plain-Python replay of the same deliveries."""

from __future__ import annotations

import datetime as dt

import pytest

from landfall import jobs
from tests.reference import duck
from tests.replay_model import replay


@pytest.mark.parametrize("folder", ["small", "medium", "odd"])
def test_merge_changes_matches_python_replay(spark, request, folder):
    root = request.getfixturevalue(folder)
    want = replay(duck(root))
    got = {r["own_resource_uuid"]: (r["source_file_id"], r["source_line_no"])
           for r in jobs.merge_changes(spark, root).collect()}
    assert len(got) == jobs.merge_changes(spark, root).count()
    assert got == want


def _equipment_keys(con):
    return [r[0] for r in con.execute("SELECT own_resource_uuid FROM equipment").fetchall()]


@pytest.mark.parametrize("folder", ["small", "medium"])
def test_load_report_matches_python_replay(spark, request, folder):
    root = request.getfixturevalue(folder)
    log = []
    replay(duck(root), log=log)
    want = sorted((e["delivery"], e["rows_read"], e["inserts"], e["updates"], e["deletes"],
                   e["errors"], e["rows_before"], e["rows_after"] - e["deletes"], e["rows_after"])
                  for e in log)
    got = sorted(tuple(r)[:9] for r in jobs.load_report(spark, root).collect())
    assert got == want


@pytest.mark.parametrize("folder", ["small", "medium"])
def test_key_history_matches_python_replay(spark, request, folder):
    root = request.getfixturevalue(folder)
    log = []
    replay(duck(root), log=log)
    want = {}
    for e in log:
        for k, source in e["touched"].items():
            outcome = "deleted" if source is None else "written"
            src = (None, None) if source is None else source
            want[(k, e["delivery"])] = (outcome, src[0], src[1], e["stamp"])
    got = {(r["own_resource_uuid"], r["delivery"]):
           (r["outcome"], r["source_file_id"], r["source_line_no"], r["valid_from"])
           for r in jobs.key_version_history(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_net_change_matches_python_replay(spark, request, folder):
    root = request.getfixturevalue(folder)
    con = duck(root)
    final = replay(con)
    stored = {}
    for k in _equipment_keys(con):
        if k is not None:
            stored[k] = stored.get(k, 0) + 1
    want = {}
    for k in set(stored) | {k for k in final if k is not None}:
        if k not in stored:
            change = "inserted"
        elif k not in final:
            change = "deleted"
        elif final[k][0] is not None:
            change = "replaced"
        else:
            change = "kept"
        want[k] = (change, stored.get(k, 0))
    got = {r["own_resource_uuid"]: (r["change"], r["stored_copies"])
           for r in jobs.net_change_per_key(spark, root).collect()}
    assert got == want


def test_table_as_of_matches_python_replay(spark, medium):
    cutoff = dt.datetime(2025, 7, 1)
    want = replay(duck(medium), cutoff=cutoff)
    got = {r["own_resource_uuid"]: (r["source_file_id"], r["source_line_no"])
           for r in jobs.table_as_of(spark, medium, "2025-07-01 00:00:00").collect()}
    assert got == want


def test_shuffled_keys_give_the_same_table_as_broadcast_ones(spark, medium):
    want = replay(duck(medium))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = {r["own_resource_uuid"]: (r["source_file_id"], r["source_line_no"])
               for r in jobs.merge_changes(spark, medium).collect()}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert got == want
