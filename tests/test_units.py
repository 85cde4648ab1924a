"""Unit cases on small rows built here, odd ones included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from landfall.functions import types as Y
from landfall.functions.time import epoch_to_text
from landfall.operators import merge as M
from landfall.sinks import tables as ST
from landfall.sources import descriptors as D


@pytest.mark.parametrize("text,lake,want", [
    ("42", "INT", 42), ("+5", "INT", 5), (" 7 ", "INT", 7), ("-0012", "INT", -12),
    ("1.5", "INT", None), ("n/a", "INT", None), ("", "INT", None),
    ("１２", "INT", None),  # full-width digits are not ASCII digits
    ("2147483647", "INT", 2147483647), ("2147483648", "INT", None),
    ("32768", "SMALLINT", None), ("-32768", "SMALLINT", -32768),
    ("2.5", "FLOAT", 2.5), ("-1e3", "DOUBLE", -1000.0), (".5", "DOUBLE", 0.5),
    ("1,5", "DOUBLE", None), ("abc", "STRING", "abc"), ("", "STRING", ""),
])
def test_strict_number_parsing(spark, text, lake, want):
    df = spark.createDataFrame([(text,)], "v string")
    got = df.select(F.expr(Y.text_to_lake_sql("v", lake)).alias("x")).first()["x"]
    assert got == want
    assert df.select(Y.text_to_lake(F.col("v"), lake).alias("x")).first()["x"] == want


def test_epoch_text_is_utc_whatever_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(0,), (None,), (-86400,), (1700000000,)], "e int")
        got = [r[0] for r in df.select(epoch_to_text(F.col("e"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == ["1970-01-01 00:00:00", None, "1969-12-31 00:00:00", "2023-11-14 22:13:20"]


def test_descriptor_scan_cleans_lines(spark):
    listing = spark.createDataFrame(
        [(1, "landing", "/landing/APP/APP_T_01012025_0900_1/APP_T_01012025_0900_1.des", 10, None),
         (2, "landing", "/landing/APP/APP_U_01012025_0900_1/APP_U_01012025_0900_1.des", 10, None)],
        "file_id bigint, zone string, path string, length bigint, modified_at timestamp")
    lines = spark.createDataFrame([
        (1, 1, "\ufeffCOLUMN_NAME;DATA_TYPE;COMMENT\r"), (1, 2, "Room_ID;int;\r"),
        (1, 3, "name;nvarchar;a;extra"), (1, 4, "short"), (1, 5, ""), (1, 6, "\r"),
        (2, 1, "COLUMN_NAME;IS_NULLABLE;DATA_TYPE"), (2, 2, "width;NO;money"),
    ], "file_id bigint, line_no int, line string")
    scan = D.descriptor_scan(listing, lines)
    got = sorted(tuple(r) for r in scan.select("file_id", "ordinal", "column_name", "source_type").collect())
    assert got == [(1, 1, "Room_ID", "int"), (1, 2, "name", "nvarchar"), (1, 3, "short", None),
                   (2, 1, "width", "money")]
    keys = {r[0]: r[2] for r in D.descriptor_key_inference(listing, scan).collect()}
    assert keys == {1: "Room_ID", 2: "width"}


def _batch(spark, rows):
    # Made-up change lines: (action, key, value, file_id, line_no).
    df = spark.createDataFrame(rows, "a string, k string, v string, file_id bigint, line_no int")
    lines = df.select(F.split(F.concat_ws(";", F.coalesce("a", F.lit("\\N")),
                                          F.coalesce("k", F.lit("\\N")),
                                          F.coalesce("v", F.lit("\\N"))), ";", -1).alias("fields"),
                      "file_id", "line_no")
    return M.typed_batch(lines, COLUMNS)


COLUMNS = [M.FieldSpec("k", "STRING"), M.FieldSpec("v", "INT")]


def test_merge_rules_on_made_up_rows(spark):
    stored = spark.createDataFrame(
        [("k1", 1), ("k1", 0), ("k2", 5), ("k3", 7), ("k4", 9), ("k5", None)], "k string, v int")
    batch = _batch(spark, [
        ("U", "k1", "3", 10, 1),   # update beats stored rows
        ("D", "k2", "0", 10, 2), ("U", "k2", "8", 10, 3),  # a delete wins whatever the order
        ("X", "k3", "1", 10, 4), ("U", "k3", "2", 10, 5),  # unknown actions outrank U
        ("I", "k4", "4", 10, 7), ("I", "k4", "2", 10, 6),  # equal actions: smaller value
        ("U", "k6", "1", 10, 8),   # an update of an absent key inserts
        ("I", "k7", "1", 10, 9), ("I", "k7", "1", 10, 10),  # exact copies: earlier line
        (None, "k5", "6", 10, 11),  # a null action still beats the stored row
    ])
    merged = M.merge_batch(stored, batch, "k", COLUMNS)
    got = sorted(tuple(r) for r in merged.collect())
    assert got == [("k1", 3, 10, 1), ("k3", 1, 10, 4), ("k4", 2, 10, 6), ("k5", 6, 10, 11),
                   ("k6", 1, 10, 8), ("k7", 1, 10, 9)]


def test_merge_twice_is_stable_and_partitioning_free(spark):
    stored = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    batch = _batch(spark, [("U", "a", "5", 1, 1), ("I", "c", "1", 1, 2), ("D", "b", "1", 1, 3)])
    once = M.merge_batch(stored, batch, "k", COLUMNS)
    twice = M.merge_batch(once.drop(*M.LINEAGE), batch, "k", COLUMNS)
    spread = M.merge_batch(stored.repartition(5), batch.repartition(3), "k", COLUMNS)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect())) == sorted(
        map(tuple, spread.collect()))


def test_conform_adds_drops_and_converts(spark):
    stored = spark.createDataFrame([("a", "12", "gone")], "k string, v string, old string")
    out = M.conform(stored, [M.FieldSpec("k", "STRING"), M.FieldSpec("v", "INT"),
                             M.FieldSpec("new", "STRING")])
    row = out.first()
    assert (row["k"], row["v"], row["new"]) == ("a", 12, None)
    assert "old" not in out.columns


def test_union_evolving_keeps_left_columns_first(spark):
    left = spark.createDataFrame([(1, "x")], "a int, b string")
    right = spark.createDataFrame([("y", 2, "z")], "b string, a int, c string")
    out = M.union_evolving(left, right)
    assert out.columns == ["a", "b", "c"]
    assert sorted(map(tuple, out.collect())) == [(1, "x", None), (2, "y", "z")]


def test_delimited_sink_refuses_separator_and_line_breaks(spark, tmp_path):
    # Made-up rows: one value holds the separator.
    df = spark.createDataFrame([("a;b", 1)], "s string, n int")
    with pytest.raises(ST.UnsafeValueError):
        ST.write_delimited(df, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
    ok = spark.createDataFrame([("a", None), ("", 2)], "s string, n int")
    ST.write_delimited(ok, str(tmp_path / "ok"))
    assert sorted(r[0] for r in ST.read_lines(spark, str(tmp_path / "ok")).collect()) == [";2", "a;\\N"]


@pytest.mark.parametrize("lake", ["INT", "SMALLINT", "BIGINT", "FLOAT", "DOUBLE"])
def test_each_number_is_matched_once(lake):
    assert Y.text_to_lake_sql("v", lake).count("regexp_extract") == 1
