"""Physical plans: the shapes that keep the jobs cheap at scale."""

from __future__ import annotations

from landfall import jobs
from landfall.operators import merge as M
from landfall.operators.inventory import smallest_rows
from landfall.sources import tables as TB


def _plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_mart_lookups_are_broadcast(spark, small):
    text = _plan_text(jobs.dim_equipment(spark, small))
    assert "SortMergeJoin" not in text
    assert "BroadcastHashJoin" in text


def test_scans_read_only_needed_columns(spark, small):
    df = jobs.dim_manufacturer(spark, small)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<company_uuid:string,company_name:string,company_type:int>" in text
    assert "PushedFilters: [IsNotNull(company_type), EqualTo(company_type,1000011)]" in text


def test_no_python_in_row_logic(spark, small):
    for job in (jobs.scan_delimited, jobs.action_counts, jobs.gate_stage_report,
                jobs.dim_catalog, jobs.type_cast_failures):
        text = _plan_text(job(spark, small))
        assert "PythonUDF" not in text and "ArrowEvalPython" not in text, job.__name__


def test_merge_output_keeps_lineage(spark, small):
    df = jobs.merge_changes(spark, small)
    assert df.columns == ["own_resource_uuid", "source_file_id", "source_line_no"]
    assert M.LINEAGE == ["_source_file_id", "_source_line_no"]


def test_net_changes_shuffle_keys_not_lines(spark, small):
    text = _plan_text(jobs.net_change_per_key(spark, small))
    assert "Window" not in text and "arrays_zip" not in text


def test_field_changes_shuffle_stored_rows_and_lines_once(spark, small):
    stored = TB.read_table(spark, small, TB.EQUIPMENT)
    keys = stored.select("own_resource_uuid").distinct().hint("merge")
    text = _plan_text(smallest_rows(stored, "own_resource_uuid").join(keys, "own_resource_uuid"))
    assert text.count("Exchange hashpartitioning") == 2  # one for each side of the join
    changes = jobs.field_change_log(spark, small)._jdf.queryExecution().analyzed().toString()
    assert "map<" not in changes and "places" not in changes  # no line carries its layout's column names
