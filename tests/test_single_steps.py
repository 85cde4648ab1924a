"""One delivery's deletes and upserts against plain Python, and copies of stored tables against their originals."""

from __future__ import annotations

import collections
import functools

import pytest

from landfall import jobs
from tests import replay_model as model
from tests.reference import duck

KEY = "own_resource_uuid"


def _rows(con) -> list[dict]:
    """Stored equipment and the typed lines of its first good delivery."""
    app, delivery, des_id = model.good_equipment_deliveries(con)[0]
    columns = model.descriptor(con, des_id)
    table = con.execute("SELECT * FROM equipment")
    names = [d[0] for d in table.description]
    stored = [dict(zip(names, r)) for r in table.fetchall()]
    rows = [{"values": {n: model.convert(r.get(n), t) for n, t in columns}, "key": r[KEY], "action": None,
             "is_line": False, "line_file": None, "line_no": None} for r in stored]
    for file_id, line_no, line in model.delivery_lines(con, app, delivery):
        fields = [None if f == "\\N" else f for f in line.removesuffix("\r").split(";")]
        fields += [None] * (len(columns) + 1 - len(fields))
        values = {n: model.parse(f, t) for (n, t), f in zip(columns, fields[1:])}
        rows.append({"values": values, "key": values[KEY], "action": fields[0], "is_line": True,
                     "line_file": file_id, "line_no": line_no})
    return rows


def _shown(rows) -> collections.Counter:
    return collections.Counter((r["key"], r["action"], r["line_file"], r["line_no"]) for r in rows)


@pytest.mark.parametrize("folder", ["medium", "odd"])
def test_deletes_and_upserts_of_one_delivery(spark, request, folder):
    root = request.getfixturevalue(folder)
    rows = _rows(duck(root))
    gone = {r["key"] for r in rows if r["action"] == "D"} - {None}
    left = [r for r in rows if r["key"] not in gone]
    assert collections.Counter(map(tuple, jobs.apply_deletes(spark, root).collect())) == _shown(left)

    groups = collections.defaultdict(list)
    for r in rows:
        groups[r["key"]].append(r)
    best = []
    for members in groups.values():
        top = max((r["action"] is not None, r["action"] or "") for r in members)
        level = [r for r in members if (r["action"] is not None, r["action"] or "") == top]
        names = list(members[0]["values"])
        best.append(min(level, key=functools.cmp_to_key(lambda x, y: model._compare(x, y, names))))
    assert collections.Counter(map(tuple, jobs.apply_upserts(spark, root).collect())) == _shown(best)


@pytest.mark.parametrize("job, table", [
    (jobs.scan_parquet, "locations"), (jobs.scan_orc, "companies"),
    (jobs.sink_parquet, "locations"), (jobs.sink_orc, "asset_models")])
def test_copies_equal_the_stored_table(spark, odd, job, table):
    copy = job(spark, odd)
    stored = duck(odd).execute(f"SELECT * FROM {table}")
    assert copy.columns == [d[0] for d in stored.description]
    assert collections.Counter(map(tuple, copy.collect())) == collections.Counter(stored.fetchall())
