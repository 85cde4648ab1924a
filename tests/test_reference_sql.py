"""Every query with a fixed result matches an independent DuckDB query."""

from __future__ import annotations

import pytest

from landfall import jobs
from landfall.operators import gate, inventory, mart, quality, reports
from landfall.sources import datalines, descriptors, landing, registry
from tests.reference import assert_same, duck

CASES = {
    "file_manifest": (jobs.file_manifest, landing.FILE_MANIFEST_SQL),
    "delivery_identity": (jobs.delivery_identity, landing.DELIVERY_IDENTITY_SQL),
    "delivery_discovery": (jobs.delivery_discovery, landing.DELIVERY_DISCOVERY_SQL),
    "source_file_name": (jobs.source_file_name, landing.SOURCE_FILE_NAME_SQL),
    "registry_tables": (jobs.registry_tables, registry.REGISTRY_TABLES_SQL),
    "registry_types": (jobs.registry_types, registry.REGISTRY_TYPES_SQL),
    "descriptor_scan": (jobs.descriptor_scan, descriptors.DESCRIPTOR_SCAN_SQL),
    "descriptor_type_mapping": (jobs.descriptor_type_mapping, descriptors.DESCRIPTOR_TYPE_MAPPING_SQL),
    "descriptor_key_inference": (jobs.descriptor_key_inference,
                                 descriptors.DESCRIPTOR_KEY_INFERENCE_SQL),
    "descriptor_schema": (jobs.descriptor_schema, descriptors.DESCRIPTOR_SCHEMA_SQL),
    "descriptor_distinct_types": (jobs.descriptor_distinct_types,
                                  descriptors.DESCRIPTOR_DISTINCT_TYPES_SQL),
    "gate_registry_types": (jobs.gate_registry_types, gate.GATE_REGISTRY_TYPES_SQL),
    "gate_file_names": (jobs.gate_file_names, gate.GATE_FILE_NAMES_SQL),
    "gate_file_pairs": (jobs.gate_file_pairs, gate.GATE_FILE_PAIRS_SQL),
    "gate_already_loaded": (jobs.gate_already_loaded, gate.GATE_ALREADY_LOADED_SQL),
    "gate_descriptor_types": (jobs.gate_descriptor_types, gate.GATE_DESCRIPTOR_TYPES_SQL),
    "gate_landing_zone": (jobs.gate_landing_zone, gate.GATE_LANDING_ZONE_SQL),
    "gate_route": (jobs.gate_route, gate.GATE_ROUTE_SQL),
    "gate_stage_report": (jobs.gate_stage_report, gate.GATE_STAGE_REPORT_SQL),
    "scan_delimited": (jobs.scan_delimited, datalines.SCAN_DELIMITED_SQL),
    "action_counts": (jobs.action_counts, datalines.ACTION_COUNTS_SQL),
    "declared_limit_violations": (jobs.declared_limit_violations, datalines.DECLARED_LIMIT_VIOLATIONS_SQL),
    "equipment_inventory": (jobs.equipment_inventory, inventory.EQUIPMENT_INVENTORY_SQL),
    "distinct_rows": (jobs.distinct_rows, datalines.DISTINCT_ROWS_SQL),
    "unknown_action_lines": (jobs.unknown_action_lines, datalines.UNKNOWN_ACTION_LINES_SQL),
    "malformed_data_lines": (jobs.malformed_data_lines, datalines.MALFORMED_DATA_LINES_SQL),
    "reject_null_keys": (jobs.reject_null_keys, datalines.REJECT_NULL_KEYS_SQL),
    "type_cast_failures": (jobs.type_cast_failures, datalines.TYPE_CAST_FAILURES_SQL),
    "join_required_lookup": (jobs.join_required_lookup, mart.JOIN_REQUIRED_LOOKUP_SQL),
    "join_optional_lookups": (jobs.join_optional_lookups, mart.JOIN_OPTIONAL_LOOKUPS_SQL),
    "join_flag_lookups": (jobs.join_flag_lookups, mart.JOIN_FLAG_LOOKUPS_SQL),
    "class_path_split": (jobs.class_path_split, mart.CLASS_PATH_SPLIT_SQL),
    "epoch_to_datetime": (jobs.epoch_to_datetime, mart.EPOCH_TO_DATETIME_SQL),
    "dim_catalog": (jobs.dim_catalog, mart.DIM_CATALOG_SQL),
    "dim_location": (jobs.dim_location, mart.DIM_LOCATION_SQL),
    "dim_manufacturer": (jobs.dim_manufacturer, mart.DIM_MANUFACTURER_SQL),
    "dim_code_labels": (jobs.dim_code_labels, mart.DIM_CODE_LABELS_SQL),
    "table_replace": (jobs.table_replace, mart.DIM_MANUFACTURER_SQL),
    "orphan_manufacturer_models": (jobs.orphan_manufacturer_models,
                                   quality.ORPHAN_MANUFACTURER_MODELS_SQL),
    "duplicate_stored_keys": (jobs.duplicate_stored_keys, quality.DUPLICATE_STORED_KEYS_SQL),
    "lookup_coverage": (jobs.lookup_coverage, quality.LOOKUP_COVERAGE_SQL),
    "column_counts": (jobs.column_counts, reports.COLUMN_COUNTS_SQL),
    "initial_load": (jobs.initial_load, jobs.INITIAL_LOAD_SQL),
    "schema_evolution_log": (jobs.schema_evolution_log, jobs.SCHEMA_EVOLUTION_LOG_SQL),
    "type_drift_log": (jobs.type_drift_log, jobs.TYPE_DRIFT_LOG_SQL),
    "top_changed_keys": (jobs.top_changed_keys, jobs.TOP_CHANGED_KEYS_SQL),
    "approx_distinct_keys_per_delivery": (jobs.approx_distinct_keys_per_delivery,
                                          datalines.DISTINCT_KEYS_PER_DELIVERY_SQL),
    "profile_transpose": (jobs.profile_transpose, reports.PROFILE_TRANSPOSE_SQL),
}


@pytest.mark.parametrize("folder", ["medium", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, request, folder, name):
    root = request.getfixturevalue(folder)
    job, sql = CASES[name]
    assert_same(job(spark, root), duck(root), sql)
