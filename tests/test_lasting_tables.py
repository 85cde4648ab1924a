"""Loads that continue from earlier ones, and tables that outlive the session that wrote them."""

from __future__ import annotations

import os
import re

import pytest

from landfall import jobs
from landfall.sinks.store import TableStore
from landfall.sources.tables import read_table
from tests.reference import duck
from tests.replay_model import delivery_lines, descriptor, good_equipment_deliveries, parse, replay


@pytest.mark.parametrize("folder", ["medium", "odd"])
def test_raw_tables_hold_typed_lines_under_the_deliverys_name(spark, request, folder, tmp_path):
    root = request.getfixturevalue(folder)
    con = duck(root)
    rows = jobs.publish_raw_tables(spark, root, str(tmp_path)).collect()
    got = {}
    for r in rows:
        got.setdefault((r.app, r.delivery), {})[r.ordinal] = (r.column_name, r.row_count, r.value_count)
    for app, delivery, des in good_equipment_deliveries(con):
        lines = [re.sub("\r$", "", line).split(";") for _, _, line in delivery_lines(con, app, delivery)]
        value = lambda f, i, kind: parse(f[i] if i < len(f) and f[i] != "\\N" else None, kind)
        columns = [("action", "STRING"), *descriptor(con, des)]
        assert got[app, delivery] == {
            i: (name, len(lines), sum(value(f, i, kind) is not None for f in lines)) for i, (name, kind) in enumerate(columns)}
    name = rows[0].table_name
    spark.sql(f"DROP DATABASE {name.split('.')[0]} CASCADE")
    TableStore(spark, str(tmp_path)).attach()
    assert spark.table(name).count() == rows[0].row_count


@pytest.mark.parametrize("folder", ["medium", "odd"])
def test_field_changes_equal_a_plain_comparison(spark, request, folder):
    root = request.getfixturevalue(folder)
    con = duck(root)
    types = {d[0]: d[1] for d in con.execute("DESCRIBE equipment").fetchall()}
    kinds = {"INTEGER": "INT", "SMALLINT": "SMALLINT", "FLOAT": "FLOAT", "DOUBLE": "DOUBLE", "BIGINT": "BIGINT"}
    stored = {}
    for row in con.execute("SELECT * FROM equipment").fetchall():
        order = [(v is None, v if v is not None else 0) for v in row]
        if row[0] is not None and (row[0] not in stored or order < stored[row[0]][0]):
            stored[row[0]] = order, dict(zip(types, row))
    columns, lines = {}, {}
    for app, delivery, des in good_equipment_deliveries(con):
        names = [n for n, _ in descriptor(con, des)]
        for file_id, line_no, line in delivery_lines(con, app, delivery):
            columns[file_id], lines[file_id, line_no] = names, re.sub("\r$", "", line).split(";")
    want = set()
    for key, source in replay(con).items():
        if source[0] is None or key not in stored:
            continue
        fields = lines[source]
        for name, old in stored[key][1].items():
            if name in columns[source[0]]:
                at = columns[source[0]].index(name) + 1
                kind = kinds.get(types[name])
                new = parse(fields[at] if at < len(fields) and fields[at] != "\\N" else None, kind)
                if new != old:
                    want.add((key, name, old, new, None, None) if kind is None else (key, name, None, None, old, new))
    got = [tuple(r) for r in jobs.field_change_log(spark, root).collect()]
    assert len(got) == len(set(got)) and set(got) == want
