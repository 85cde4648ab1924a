"""Values at the edges of typing, ordering and sketches, and the equipment dimension's content."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from landfall import jobs
from landfall.functions.time import number_token
from landfall.functions.types import parse_integer
from landfall.operators import approx, mart
from landfall.sources.tables import read_table


def test_integers_end_where_the_text_ends(spark):
    rows = spark.createDataFrame([("12",), (" 12 ",), ("12\u0085",), ("12 ",)], "t string")
    assert [r[0] for r in rows.select(parse_integer(F.col("t"), "int")).collect()] == [12, 12, None, None]


def test_long_number_tokens_keep_their_order(spark):
    rows = spark.createDataFrame([("9",), ("1" + "0" * 20,), ("x",)], "t string")
    assert [r[0] for r in rows.select(number_token(F.col("t")).cast("string")).collect()] == ["9", "1" + "0" * 20, None]


def test_distinct_counts_see_empty_strings_and_one_zero(spark):
    rows = spark.createDataFrame([("", 0.0), ("a", -0.0), ("b", 1.5), (None, None)], "s string, d double")
    assert {r[0]: round(r[1]) for r in approx.column_distinct(rows).collect()} == {"s": 3, "d": 2}
    groups = spark.createDataFrame([("g", None), ("h", "k")], "g string, k string")
    assert {r[0]: r[1] for r in approx.distinct_per_group(groups, ["g"], "k").collect()} == {"g": 0.0, "h": 1.0}


def test_malformed_lines_are_written_unchanged(spark, small, monkeypatch):
    folders = []
    original = jobs.run_folder
    monkeypatch.setattr(jobs, "run_folder", lambda *a: folders.append(original(*a)) or folders[-1])
    jobs.malformed_data_lines(spark, small)
    rejected = spark.read.parquet(f"{folders[-1]}/rejects/malformed_lines")
    lines = read_table(spark, small, "file_lines")
    assert rejected.count() > 0
    assert rejected.join(lines, ["file_id", "line_no", "line"], "left_anti").count() == 0


def test_equipment_dimension_values(spark, odd):
    equipment = read_table(spark, odd, "equipment")
    lists: dict = {}
    for r in read_table(spark, odd, "code_lists").collect():
        lists.setdefault((r.list_name, r.id), set()).add(r.sym)
    rows = {r.own_resource_uuid: r for r in equipment.dropDuplicates(["own_resource_uuid"]).collect()}
    once = equipment.groupBy("own_resource_uuid").count().where("count = 1").collect()
    single = {r.own_resource_uuid for r in once}
    checked = 0
    for got in jobs.dim_equipment(spark, odd).collect():
        if got.equipment_uuid not in single:
            continue
        checked += 1
        source = rows[got.equipment_uuid]
        assert all(got[name] == source[col] for name, col in mart.EQUIPMENT_VALUES.items() if got[name] == got[name])
        for name, col in mart.EQUIPMENT_DATES.items():
            epoch = source[col]
            want = None if epoch is None else dt.datetime.fromtimestamp(epoch, dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
            assert got[name] == want
        for name, col in mart.EQUIPMENT_SWITCHES.items():
            assert got[name] == (source[col] if source[col] in (0, 1) else 0)
        for name, col in mart.EQUIPMENT_CODES.items():
            labels = lists.get((mart.EQUIPMENT_LOOKUPS[col], source[col]))
            assert (got[f"{name}_id"] is None) == (labels is None)
            assert labels is None or (got[f"{name}_id"] == source[col] and got[name] in labels)
    assert checked > 0
