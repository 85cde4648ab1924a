"""Three made-up deliveries of one table whose descriptor changes between loads."""

from __future__ import annotations

import datetime as dt

import pytest

from landfall import jobs

# Made up for the test: one application with one table, three deliveries.
DELIVERIES = {
    "SHOP_ITEM_01012025_0900_1": (
        ["COLUMN_NAME;DATA_TYPE;COMMENT", "item_id;int;", "label;nvarchar;", "qty;int;"],
        ["I;1;pen;3", "I;2;ink;5", "I;2;ink;5"],
    ),
    "SHOP_ITEM_02012025_0900_1": (
        ["COLUMN_NAME;IS_NULLABLE;DATA_TYPE", "item_id;NO;int", "label;YES;nvarchar",
         "qty;YES;nvarchar", "note;YES;nvarchar"],
        ["U;1;pen;three;fine", "D;2;ink;5;gone"],
    ),
    "SHOP_ITEM_03012025_0900_1": (
        ["COLUMN_NAME;DATA_TYPE;COMMENT", "item_id;int;", "name;nvarchar;", "qty;int;"],
        ["I;3;cap; 7 ", "U;1;pen;x"],
    ),
}


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("shop")
    files, lines, file_id = [], [], 0
    for day, (delivery, (des, dat)) in enumerate(DELIVERIES.items(), start=1):
        for ext, content in (("des", des), ("dat", dat)):
            file_id += 1
            files.append((file_id, "landing", f"/landing/SHOP/{delivery}/{delivery}.{ext}",
                          10 * len(content), dt.datetime(2025, 1, day, 10, file_id)))
            lines += [(file_id, i, text) for i, text in enumerate(content, start=1)]
    registry = [("application", "SHOP", 1, "TABLE_NAME;DESCRIPTION;OWNER"),
                ("application", "SHOP", 2, "ITEM;items;me"),
                ("table", "SHOP", 1, "TABLE_NAME;COLUMN_NAME;DATA_TYPE;IS_NULLABLE"),
                ("table", "SHOP", 2, "ITEM;item_id;int;NO")]
    spark.createDataFrame(files, "file_id bigint, zone string, path string, length bigint, "
                          "modified_at timestamp").write.parquet(f"{root}/landing_files.parquet")
    spark.createDataFrame(lines, "file_id bigint, line_no int, line string").write.parquet(
        f"{root}/file_lines.parquet")
    spark.createDataFrame(registry, "registry string, app string, line_no int, line string").write.parquet(
        f"{root}/registry_lines.parquet")
    return str(root)


def test_schema_evolution_and_type_drift(spark, shop):
    evolution = sorted(tuple(r)[2:] for r in jobs.schema_evolution_log(spark, shop).collect())
    assert evolution == [
        ("SHOP_ITEM_02012025_0900_1", "note", "added"),
        ("SHOP_ITEM_03012025_0900_1", "label", "dropped"),
        ("SHOP_ITEM_03012025_0900_1", "name", "added"),
        ("SHOP_ITEM_03012025_0900_1", "note", "dropped"),
    ]
    drift = sorted(tuple(r)[2:] for r in jobs.type_drift_log(spark, shop).collect())
    assert drift == [("SHOP_ITEM_02012025_0900_1", "qty", "INT", "STRING"),
                     ("SHOP_ITEM_03012025_0900_1", "qty", "STRING", "INT")]


def test_schema_logs_collect_no_deliveries(spark, shop, monkeypatch):
    def collect(self):
        raise AssertionError("rows were collected")

    monkeypatch.setattr(type(spark.range(1)), "collect", collect)
    jobs.schema_evolution_log(spark, shop)
    jobs.type_drift_log(spark, shop)
