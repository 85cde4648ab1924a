"""Runnable jobs: each takes a SparkSession and a lake root and returns a DataFrame.

A lake root is a folder of Parquet tables (see ``landfall.sources.tables``).
Jobs that write (table versions, reports, rejects, copies) write under a fresh
run folder inside the cluster's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.functions import time as TM
from landfall.functions import types as Y
from landfall.operators import approx as AP
from landfall.operators import gate as G
from landfall.operators import graph as GR
from landfall.operators import inventory as IV
from landfall.operators import mart as MT
from landfall.operators import merge as M
from landfall.operators import quality as Q
from landfall.operators import reports as RP
from landfall.plans import history as HI
from landfall.plans import ingest as IN
from landfall.plans import raw as RW
from landfall.plans import replay as RY
from landfall.plans.deliveries import Delivery, Lake, plan
from landfall.sinks import tables as ST
from landfall.sinks.files import copy_deliveries
from landfall.sinks.store import TableStore, run_folder
from landfall.sources import datalines as DL
from landfall.sources import descriptors as D
from landfall.sources import landing as L
from landfall.sources import registry as R
from landfall.sources import tables as TB
from landfall.streaming import landing as SL

EQUIPMENT_KEY = "own_resource_uuid"
EQUIPMENT_TOKEN = "EQPHYS"
MODEL_TOKEN = "MODELDEF"
# Default moment for rebuilding the equipment table as of a point in time.
DEFAULT_CUTOFF = "2025-07-01 00:00:00"
# Default run time written in the gate's stage report.
DEFAULT_RUN_TIME = "2026-01-01 00:00:00"
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 42
TOP_KEYS = 20
HEAVY_SHARE = 0.01


def _stored(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: TB.read_table(spark, root, name)
            for name in (TB.EQUIPMENT, TB.ASSET_MODELS, TB.COMPANIES, TB.LOCATIONS, TB.CODE_LISTS)}


# -- landing zone ------------------------------------------------------------

def file_manifest(spark: SparkSession, root: str) -> DataFrame:
    return L.file_manifest(Lake(spark, root).landing_files)


def delivery_discovery(spark: SparkSession, root: str) -> DataFrame:
    return L.delivery_discovery(Lake(spark, root).landing_files)


def delivery_identity(spark: SparkSession, root: str) -> DataFrame:
    return L.delivery_identity(Lake(spark, root).landing_files)


def source_file_name(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return L.source_file_name(lake.landing_files, lake.file_lines)


def late_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return Q.late_deliveries(Lake(spark, root).landing_files)


# -- descriptors and registries ---------------------------------------------

def descriptor_scan(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return D.descriptor_scan(lake.landing_files, lake.file_lines)


def descriptor_type_mapping(spark: SparkSession, root: str) -> DataFrame:
    return D.descriptor_type_mapping(descriptor_scan(spark, root))


def descriptor_key_inference(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return D.descriptor_key_inference(lake.landing_files, descriptor_scan(spark, root))


def descriptor_schema(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return D.descriptor_schema(lake.landing_files, descriptor_scan(spark, root))


def descriptor_distinct_types(spark: SparkSession, root: str) -> DataFrame:
    return D.descriptor_distinct_types(descriptor_scan(spark, root))


def registry_tables(spark: SparkSession, root: str) -> DataFrame:
    return R.registry_tables(Lake(spark, root).registry_lines)


def registry_types(spark: SparkSession, root: str) -> DataFrame:
    return R.registry_types(Lake(spark, root).registry_lines)


# -- gate ----------------------------------------------------------------------

def gate_registry_types(spark: SparkSession, root: str) -> DataFrame:
    return G.registry_type_violations(Lake(spark, root).registry_lines)


def gate_file_names(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return G.file_name_violations(lake.landing_files, lake.registry_lines)


def gate_file_pairs(spark: SparkSession, root: str) -> DataFrame:
    return G.file_pair_violations(Lake(spark, root).landing_files).select(
        "file_id", "app", "delivery", "error_code"
    )


def gate_already_loaded(spark: SparkSession, root: str) -> DataFrame:
    return G.already_loaded_violations(Lake(spark, root).landing_files)


def gate_descriptor_types(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return G.descriptor_type_violations(lake.landing_files, lake.file_lines).select(
        "file_id", "app", "delivery", "error_code"
    )


def gate_stage_report(spark: SparkSession, root: str, run_time: str = DEFAULT_RUN_TIME) -> DataFrame:
    lake = Lake(spark, root)
    return G.stage_report(lake.landing_files, lake.file_lines, lake.registry_lines, run_time)


# -- data lines of good deliveries ------------------------------------------

def scan_delimited(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return DL.scan_delimited(lake.landing_files, lake.file_lines, lake.good, lake.descriptors)


def malformed_data_lines(spark: SparkSession, root: str) -> DataFrame:
    """Malformed lines; the offending lines are also written, unchanged, to a rejects table."""
    lake = Lake(spark, root)
    bad = DL.malformed_lines(lake.landing_files, lake.file_lines, lake.good, lake.descriptors)
    path = f"{run_folder(spark, 'malformed')}/rejects/malformed_lines"
    bad.write.parquet(path)
    return spark.read.schema(bad.schema).parquet(path).select("file_id", "line_no", "delivery", "field_count", "expected_count")


def unknown_action_lines(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return DL.unknown_action_lines(lake.landing_files, lake.file_lines, lake.good)


def reject_null_keys(spark: SparkSession, root: str) -> DataFrame:
    """Lines without a key value; they are also written to a rejects table."""
    lake = Lake(spark, root)
    rejected = DL.null_key_lines(lake.landing_files, lake.file_lines, lake.good, lake.descriptors)
    path = f"{run_folder(spark, 'null-keys')}/rejects/null_keys"
    rejected.write.parquet(path)
    return spark.read.parquet(path).select("file_id", "line_no", "delivery", "key_column")


def type_cast_failures(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return DL.type_cast_failures(lake.landing_files, lake.file_lines, lake.good, lake.descriptors)


def declared_limit_violations(spark: SparkSession, root: str) -> DataFrame:
    """Data values that break the nullability or the length that their descriptor declares."""
    lake = Lake(spark, root)
    return DL.limit_violations(lake.landing_files, lake.file_lines, lake.good)


def distinct_rows(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return DL.distinct_lines(lake.landing_files, lake.file_lines, lake.good)


def action_counts(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return DL.action_counts(lake.landing_files, lake.file_lines, lake.good)


def sample_change_lines(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return DL.sample_lines(lake.landing_files, lake.file_lines, SAMPLE_FRACTION, SAMPLE_SEED)


def _equipment_keys(lake: Lake) -> DataFrame:
    """Key field (own_resource_uuid) of every line of the good EQPHYS deliveries."""
    good = lake.good_of(TB.STORED_APP, EQUIPMENT_TOKEN)
    cols = DL.delivery_columns(lake.landing_files, lake.file_lines, good, lake.descriptors).filter(
        F.col("column_name") == F.lit(EQUIPMENT_KEY)
    ).groupBy("app", "delivery").agg(F.min("ordinal").alias("key_ordinal"))
    lines = DL.split_lines(DL.raw_lines(lake.landing_files, lake.file_lines, good))
    return lines.join(cols, ["app", "delivery"]).select(
        "app", "delivery", "file_id", "line_no",
        F.when(F.get(F.col("fields"), F.col("key_ordinal")) != F.lit("\\N"),
               F.get(F.col("fields"), F.col("key_ordinal"))).alias(EQUIPMENT_KEY),
    )


def top_changed_keys(spark: SparkSession, root: str) -> DataFrame:
    keys = _equipment_keys(Lake(spark, root)).filter(F.col(EQUIPMENT_KEY).isNotNull())
    top = (keys.groupBy(EQUIPMENT_KEY).agg(F.count("*").alias("lines"))
           .orderBy(F.col("lines").desc(), F.col(EQUIPMENT_KEY).asc()).limit(TOP_KEYS))
    w = Window.orderBy(F.col("lines").desc(), F.col(EQUIPMENT_KEY).asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), EQUIPMENT_KEY, "lines")


def approx_top_changed_keys(spark: SparkSession, root: str) -> DataFrame:
    return AP.heavy_hitters(_equipment_keys(Lake(spark, root)), EQUIPMENT_KEY, HEAVY_SHARE)


def approx_distinct_keys_per_delivery(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    keyed = DL.keyed_lines(lake.landing_files, lake.file_lines, lake.good, lake.descriptors)
    return AP.distinct_per_group(keyed, ["app", "delivery"], "key_value")


def approx_column_distinct(spark: SparkSession, root: str) -> DataFrame:
    return AP.column_distinct(TB.read_table(spark, root, TB.EQUIPMENT))


def approx_epoch_quantiles(spark: SparkSession, root: str) -> DataFrame:
    cols = MT.EPOCH_COLUMNS + ["last_update_date"]
    return AP.column_quartiles(TB.read_table(spark, root, TB.EQUIPMENT), cols)


# -- merge: one delivery -------------------------------------------------------

def _first_equipment_delivery(lake: Lake) -> Delivery:
    deliveries = plan(lake, lake.good_of(TB.STORED_APP, EQUIPMENT_TOKEN))
    return deliveries[0]


def _typed_delivery(lake: Lake, d: Delivery) -> DataFrame:
    one = lake.spark.createDataFrame([(d.app, d.delivery)], "app string, delivery string")
    lines = DL.split_lines(DL.raw_lines(lake.landing_files, lake.file_lines, one))
    return M.typed_batch(lines, d.columns)


def _merge_rows(df: DataFrame) -> DataFrame:
    return df.select(
        EQUIPMENT_KEY, F.col(M.ACTION).alias("action"),
        F.col(M.LINE_FILE).alias("source_file_id"), F.col(M.LINE_NO).alias("source_line_no"),
    )


def apply_deletes(spark: SparkSession, root: str) -> DataFrame:
    """Deletes of the first good equipment delivery applied to the stored rows and its lines."""
    lake = Lake(spark, root)
    d = _first_equipment_delivery(lake)
    stored = TB.read_table(spark, root, TB.EQUIPMENT)
    return _merge_rows(M.apply_deletes(stored, _typed_delivery(lake, d), EQUIPMENT_KEY, d.columns))


def apply_upserts(spark: SparkSession, root: str) -> DataFrame:
    """Survivor per key of the stored rows and the first good equipment delivery, no deletes."""
    lake = Lake(spark, root)
    d = _first_equipment_delivery(lake)
    stored = TB.read_table(spark, root, TB.EQUIPMENT)
    return _merge_rows(M.apply_upserts(stored, _typed_delivery(lake, d), EQUIPMENT_KEY, d.columns))


def union_evolving(spark: SparkSession, root: str) -> DataFrame:
    """The stored equipment table unioned with the typed lines of its last good delivery."""
    lake = Lake(spark, root)
    deliveries = plan(lake, lake.good_of(TB.STORED_APP, EQUIPMENT_TOKEN))
    d = deliveries[-1]
    batch = _typed_delivery(lake, d).drop(M.IS_LINE, M.LINE_FILE, M.LINE_NO, *M.LINEAGE)
    return M.union_evolving(TB.read_table(spark, root, TB.EQUIPMENT), batch)


def schema_conform(spark: SparkSession, root: str) -> DataFrame:
    """Every good model change line projected onto the stored asset_models schema."""
    lake = Lake(spark, root)
    good = lake.good_of(TB.STORED_APP, MODEL_TOKEN)
    cols = DL.delivery_columns(lake.landing_files, lake.file_lines, good, lake.descriptors)
    positions = cols.groupBy("app", "delivery", "column_name").agg(F.min("ordinal").alias("pos"))
    by_name = positions.groupBy("app", "delivery").agg(
        F.map_from_entries(F.collect_list(F.struct("column_name", "pos"))).alias("pos_of")
    )
    lines = DL.split_lines(DL.raw_lines(lake.landing_files, lake.file_lines, good)).join(
        by_name, ["app", "delivery"]
    )
    target = TB.read_table(spark, root, TB.ASSET_MODELS)
    out = []
    for name, dtype in target.dtypes:
        text = F.when(F.get(F.col("fields"), F.col("pos_of")[name]) != F.lit("\\N"),
                      F.get(F.col("fields"), F.col("pos_of")[name]))
        lake_type = "STRING" if dtype == "string" else dtype.upper()
        out.append(Y.text_to_lake(text, lake_type).alias(name))
    return lines.select("file_id", "line_no", "action", *out)


# -- merge: the replay of all equipment deliveries ---------------------------

def _equipment_deliveries(lake: Lake, cutoff: str | None = None) -> list[Delivery]:
    """Every good equipment delivery, or those stamped up to a cutoff, in load order."""
    deliveries = plan(lake, lake.good_of(TB.STORED_APP, EQUIPMENT_TOKEN))
    if cutoff is not None:
        stamps = _stamps(lake.spark, deliveries)
        deliveries = [d for d in deliveries if stamps.get(d.seq) is not None and stamps[d.seq] <= cutoff]
    return deliveries


def _equipment_replay(spark: SparkSession, root: str, reports: bool = False,
                      name: str = "merge") -> tuple[RY.Replay, list]:
    lake = Lake(spark, root)
    deliveries = plan(lake, lake.good_of(TB.STORED_APP, EQUIPMENT_TOKEN))
    store = TableStore(spark, run_folder(spark, name))
    start = {(TB.STORED_APP, EQUIPMENT_TOKEN): TB.read_table(spark, root, TB.EQUIPMENT)}
    replay = RY.Replay(lake, store, deliveries, start, key=EQUIPMENT_KEY,
                       require_single_descriptor=False, reports=reports)
    return replay, replay.run()


def _stamps(spark: SparkSession, deliveries: list[Delivery]) -> dict[int, str]:
    """UTC stamp text ('yyyy-MM-dd HH:mm:ss') of each delivery, from its name tokens."""
    rows = [(d.seq, d.date_token, d.hour_token) for d in deliveries]
    if not rows:
        return {}
    df = spark.createDataFrame(rows, "seq int, d string, h string")
    stamp = TM.epoch_to_text(F.unix_seconds(TM.delivery_stamp(F.col("d"), F.col("h"))))
    return {r["seq"]: r["stamp"] for r in df.select("seq", stamp.alias("stamp")).collect()}


def _final_equipment(spark: SparkSession, root: str, replay: RY.Replay, results: list) -> DataFrame:
    final = replay.final_table(results, TB.STORED_APP, EQUIPMENT_TOKEN)
    if final is None:
        stored = TB.read_table(spark, root, TB.EQUIPMENT)
        return stored.select(EQUIPMENT_KEY).distinct().select(
            EQUIPMENT_KEY, F.lit(None).cast("bigint").alias("source_file_id"),
            F.lit(None).cast("int").alias("source_line_no"),
        )
    return final.select(
        EQUIPMENT_KEY, F.col(M.SOURCE_FILE).alias("source_file_id"),
        F.col(M.SOURCE_LINE).alias("source_line_no"),
    )


def merge_changes(spark: SparkSession, root: str) -> DataFrame:
    """Replay every good equipment delivery in order; the source of each final key."""
    replay, results = _equipment_replay(spark, root)
    return _final_equipment(spark, root, replay, results)


def table_as_of(spark: SparkSession, root: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """The equipment table as it stood at ``cutoff`` (UTC), from deliveries stamped up to then."""
    lake = Lake(spark, root)
    last = HI.outcomes(lake, _equipment_deliveries(lake, cutoff), EQUIPMENT_KEY, last=True)
    stored = lake.table(TB.EQUIPMENT).select(EQUIPMENT_KEY).distinct()
    kept = stored.join(last, EQUIPMENT_KEY, "left_anti").select(
        EQUIPMENT_KEY, F.lit(None).cast("bigint").alias("source_file_id"),
        F.lit(None).cast("int").alias("source_line_no"))
    return last.where("not deleted").select(
        EQUIPMENT_KEY, F.col("file_id").alias("source_file_id"), F.col("line_no").alias("source_line_no")
    ).unionByName(kept)


def load_report(spark: SparkSession, root: str) -> DataFrame:
    """One report row per equipment delivery applied by the replay."""
    _, results = _equipment_replay(spark, root, name="load-report")
    rows = [(r.delivery, r.rows_read, r.inserts, r.updates, r.deletes, r.errors, r.rows_before,
             r.rows_before_legacy, r.rows_after, r.schema_text)
            for r in results if r.status == RY.LOADED]
    return spark.createDataFrame(rows, (
        "delivery string, rows_read bigint, inserts bigint, updates bigint, deletes bigint, "
        "errors bigint, rows_before bigint, rows_before_legacy bigint, rows_after bigint, "
        "schema_text string"))


def net_change_per_key(spark: SparkSession, root: str) -> DataFrame:
    """Each key's fate over the whole replay: inserted, deleted, replaced or kept."""
    lake = Lake(spark, root)
    stored = lake.table(TB.EQUIPMENT).filter(F.col(EQUIPMENT_KEY).isNotNull()).groupBy(
        EQUIPMENT_KEY).agg(F.count("*").alias("stored_copies"))
    both = stored.join(HI.fates(lake, _equipment_deliveries(lake), EQUIPMENT_KEY), EQUIPMENT_KEY, "full")
    change = (
        F.when(F.col("deleted").isNull(), F.lit("kept"))
        .when(F.col("deleted"), F.lit("deleted"))
        .when(F.col("stored_copies").isNull(), F.lit("inserted"))
        .otherwise(F.lit("replaced"))
    )
    # A key that came and went between is in neither table.
    return both.where("stored_copies IS NOT NULL OR NOT deleted").select(
        EQUIPMENT_KEY, change.alias("change"),
        F.coalesce(F.col("stored_copies"), F.lit(0)).cast("bigint").alias("stored_copies"))


def key_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Per key and delivery touching it: deleted or the surviving line, with validity interval."""
    lake = Lake(spark, root)
    deliveries = _equipment_deliveries(lake)
    names = spark.createDataFrame([(d.seq, d.delivery, d.date_token, d.hour_token) for d in deliveries],
                                  "seq int, delivery string, d string, h string")
    hist = HI.outcomes(lake, deliveries, EQUIPMENT_KEY).join(F.broadcast(names), "seq").select(
        EQUIPMENT_KEY, "delivery", "seq",
        F.when(F.col("deleted"), F.lit("deleted")).otherwise(F.lit("written")).alias("outcome"),
        F.when(~F.col("deleted"), F.col("file_id")).alias("source_file_id"),
        F.when(~F.col("deleted"), F.col("line_no")).alias("source_line_no"),
        TM.delivery_stamp(F.col("d"), F.col("h")).alias("valid_from"),
    )
    by_key = Window.partitionBy(EQUIPMENT_KEY).orderBy("seq")
    return hist.select(
        EQUIPMENT_KEY, "delivery", "outcome", "source_file_id", "source_line_no", "valid_from",
        F.lead("valid_from").over(by_key).alias("valid_to"),
    )


def field_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Which fields of stored equipment the change replay altered, with old and new values."""
    lake = Lake(spark, root)
    return HI.field_changes(lake, _equipment_deliveries(lake), lake.table(TB.EQUIPMENT), EQUIPMENT_KEY)


# -- reports -------------------------------------------------------------------

def equipment_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Machines, cores and memory per country and manufacturer, with subtotals and a grand total."""
    t = _stored(spark, root)
    return IV.equipment_inventory(t["equipment"], t["asset_models"], t["companies"], t["locations"])


def column_counts(spark: SparkSession, root: str) -> DataFrame:
    return RP.column_counts(TB.read_table(spark, root, TB.ASSET_MODELS))


def profile_transpose(spark: SparkSession, root: str) -> DataFrame:
    return RP.profile_tables({name: TB.read_table(spark, root, name)
                              for name in (TB.EQUIPMENT, TB.ASSET_MODELS, TB.COMPANIES, TB.LOCATIONS)})


# -- mart ------------------------------------------------------------------------

def join_required_lookup(spark: SparkSession, root: str) -> DataFrame:
    t = _stored(spark, root)
    return MT.join_required_lookup(t["asset_models"], t["companies"])


def join_optional_lookups(spark: SparkSession, root: str) -> DataFrame:
    t = _stored(spark, root)
    return MT.join_optional_lookups(t["asset_models"], t["code_lists"])


def join_flag_lookups(spark: SparkSession, root: str) -> DataFrame:
    t = _stored(spark, root)
    return MT.join_flag_lookups(t["asset_models"], t["code_lists"])


def epoch_to_datetime(spark: SparkSession, root: str) -> DataFrame:
    return MT.epochs_as_text(TB.read_table(spark, root, TB.EQUIPMENT))


def class_path_split(spark: SparkSession, root: str) -> DataFrame:
    return MT.class_path_split(TB.read_table(spark, root, TB.CODE_LISTS))


def dim_catalog(spark: SparkSession, root: str) -> DataFrame:
    t = _stored(spark, root)
    return MT.dim_catalog(t["asset_models"], t["companies"], t["code_lists"])


def dim_equipment(spark: SparkSession, root: str) -> DataFrame:
    t = _stored(spark, root)
    return MT.dim_equipment(t["equipment"], t["code_lists"])


def dim_location(spark: SparkSession, root: str) -> DataFrame:
    t = _stored(spark, root)
    return MT.dim_location(t["locations"], t["code_lists"])


def dim_manufacturer(spark: SparkSession, root: str) -> DataFrame:
    return MT.dim_manufacturer(TB.read_table(spark, root, TB.COMPANIES))


def dim_code_labels(spark: SparkSession, root: str) -> DataFrame:
    return MT.dim_code_labels(TB.read_table(spark, root, TB.CODE_LISTS))


def orphan_manufacturer_models(spark: SparkSession, root: str) -> DataFrame:
    t = _stored(spark, root)
    return Q.orphan_manufacturer_models(t["asset_models"], t["companies"])


def lookup_coverage(spark: SparkSession, root: str) -> DataFrame:
    t = _stored(spark, root)
    return Q.lookup_coverage(t, t["code_lists"])


def duplicate_stored_keys(spark: SparkSession, root: str) -> DataFrame:
    return Q.duplicate_stored_keys(_stored(spark, root))


# -- company graphs ----------------------------------------------------------------

def company_hierarchy_roots(spark: SparkSession, root: str) -> DataFrame:
    companies = TB.read_table(spark, root, TB.COMPANIES)
    return GR.hierarchy_roots(companies, run_folder(spark, "hierarchy"))


def duplicate_company_groups(spark: SparkSession, root: str) -> DataFrame:
    companies = TB.read_table(spark, root, TB.COMPANIES)
    return GR.duplicate_groups(companies, run_folder(spark, "duplicates"))


# -- gate runs, routing and ingestion ---------------------------------------------

def gate_landing_zone(spark: SparkSession, root: str, run_time: str = DEFAULT_RUN_TIME) -> DataFrame:
    """The whole gate: per-file first failing stage and delivery verdict.

    Also writes the stage report and copies every delivery to its area.
    """
    store = TableStore(spark, run_folder(spark, "gate"))
    return IN.gate_landing_zone(Lake(spark, root), store, run_time)


def gate_route(spark: SparkSession, root: str) -> DataFrame:
    """Area of every landing delivery; its files are copied to that area."""
    lake = Lake(spark, root)
    routes = G.route(lake.landing_files, lake.gate)
    target = f"{run_folder(spark, 'route')}/areas"
    copy_deliveries(lake.landing_files, lake.file_lines, routes, target).write.format("noop").mode(
        "overwrite").save()
    return routes


def ingest_batch(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Load every ready delivery in order, with reports and profiles, then refresh the mart.

    With a ``folder`` that an earlier call used, the load goes on from what that left.
    """
    return IN.ingest_batch(spark, root, TableStore(spark, folder or run_folder(spark, "ingest")))


def ingest_daily_runs(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Load the landing zone in daily runs, each continuing from the tables the one before left.

    ``folder`` is the lasting storage of these tables; without one, it is a fresh folder.
    """
    return IN.ingest_daily_runs(spark, root, TableStore(spark, folder or run_folder(spark, "daily")))


def publish_raw_tables(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Publish each good delivery's lines as a typed table of its own, and profile these tables."""
    return RW.publish_raw_tables(Lake(spark, root), TableStore(spark, folder or run_folder(spark, "raw-tables")))


def ingest_delivery(spark: SparkSession, root: str, app: str | None = None,
                    delivery: str | None = None) -> DataFrame:
    """Load one delivery alone (by default the first one a batch would load)."""
    return IN.ingest_delivery(spark, root, TableStore(spark, run_folder(spark, "ingest-one")),
                              app, delivery)


def gate_then_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Gate the landing zone, then load only the good deliveries."""
    return IN.gate_then_ingest(spark, root, TableStore(spark, run_folder(spark, "gate-ingest")),
                               DEFAULT_RUN_TIME)


def resume_ingest_batch(spark: SparkSession, root: str) -> DataFrame:
    """A batch load stopped after half of its loads, then rerun to the end.

    The rerun skips committed loads; the result equals one uninterrupted run.
    """
    store = TableStore(spark, run_folder(spark, "resume"))
    lake = Lake(spark, root)
    planned = plan(lake, L.delivery_discovery(lake.landing_files))
    IN.ingest_batch(spark, root, store, max_loads=len(planned) // 2)
    return IN.ingest_batch(spark, root, store)


def mart_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild every ASSETREF dimension from the stored tables and replace its table."""
    store = TableStore(spark, run_folder(spark, "mart"))
    return IN.refresh_mart(store, _stored(spark, root))


def initial_load(spark: SparkSession, root: str) -> DataFrame:
    """First good delivery of each table without a stored table, loaded whole."""
    lake = Lake(spark, root)
    deliveries = plan(lake, lake.good)
    stored = {(TB.STORED_APP, token) for token in TB.STORED_TABLES}
    firsts, seen = [], set()
    for d in deliveries:
        table = (d.app, d.table_name)
        if d.table_name and table not in stored and table not in seen and d.columns:
            seen.add(table)
            firsts.append(d)
    store = TableStore(spark, run_folder(spark, "initial"))
    replay = RY.Replay(lake, store, firsts, {}, require_single_descriptor=False, require_key=False)
    results = replay.run()
    parts = None
    for r in results:
        if r.status != RY.LOADED:
            continue
        part = store.read(r.version_path).select(
            F.lit(r.app).alias("app"), F.lit(r.table_name).alias("table_name"),
            F.lit(r.delivery).alias("delivery"),
            F.col(M.SOURCE_FILE).alias("file_id"), F.col(M.SOURCE_LINE).alias("line_no"),
        )
        parts = part if parts is None else parts.unionByName(part)
    if parts is None:
        return spark.createDataFrame(
            [], "app string, table_name string, delivery string, file_id bigint, line_no int")
    return parts


# -- table sinks and sources -------------------------------------------------------

def scan_parquet(spark: SparkSession, root: str) -> DataFrame:
    """The stored locations table read with its declared schema."""
    return ST.read_with_schema(spark, TB.table_path(root, TB.LOCATIONS), "parquet",
                               TB.LOCATIONS_SCHEMA)


def scan_orc(spark: SparkSession, root: str) -> DataFrame:
    """An ORC copy of the stored companies table, read with its declared schema."""
    path = f"{run_folder(spark, 'orc')}/companies"
    ST.write_files(TB.read_table(spark, root, TB.COMPANIES), path, "orc")
    return ST.read_with_schema(spark, path, "orc", TB.COMPANIES_SCHEMA)


def sink_delimited(spark: SparkSession, root: str) -> DataFrame:
    """The stored locations table written as ';'-separated text and read back."""
    path = f"{run_folder(spark, 'delimited')}/locations"
    locations = ST.read_with_schema(spark, TB.table_path(root, TB.LOCATIONS), "parquet",
                                    TB.LOCATIONS_SCHEMA)
    ST.write_delimited(locations, path)
    return ST.read_lines(spark, path)


def sink_parquet(spark: SparkSession, root: str) -> DataFrame:
    """The stored locations table saved as a Parquet table and read back."""
    store = TableStore(spark, run_folder(spark, "sink-parquet"))
    return store.replace(TB.read_table(spark, root, TB.LOCATIONS), "lake_copy", "locations")


def sink_orc(spark: SparkSession, root: str) -> DataFrame:
    """The stored asset_models table saved as an ORC table and read back."""
    store = TableStore(spark, run_folder(spark, "sink-orc"))
    return store.replace(TB.read_table(spark, root, TB.ASSET_MODELS), "lake_copy", "asset_models",
                         fmt="orc")


def table_replace(spark: SparkSession, root: str) -> DataFrame:
    """assetref.dim_manufacturer replaced twice in a row; the table after the second."""
    store = TableStore(spark, run_folder(spark, "replace"))
    dim = MT.dim_manufacturer(TB.read_table(spark, root, TB.COMPANIES))
    store.replace(dim, "assetref", "dim_manufacturer")
    return store.replace(dim, "assetref", "dim_manufacturer")


def _report_paths(replay: RY.Replay, results: list) -> list[tuple[str, str]]:
    from landfall.sinks import reports as RPS

    by_seq = {d.seq: d for d in replay.deliveries}
    return [(r.delivery, RPS.report_folder(replay.store.folder, by_seq[r.seq]))
            for r in results if r.status == RY.LOADED]


def _load_of(path: str):
    """The part of a report file's path that names its application, table and delivery."""
    return F.regexp_extract(path, r"/integration/([^/]+/[^/]+/[^/]+)/(columns_study/)?[^/]+$", 1)


def sink_report_text(spark: SparkSession, root: str) -> DataFrame:
    """Text report of every equipment load of the replay, read back line by line."""
    from landfall.sinks import reports as RPS

    replay, results = _equipment_replay(spark, root, reports=True, name="report-text")
    folders = spark.createDataFrame(
        [(d, f"{folder}/{RPS.REPORT_FILE}") for d, folder in _report_paths(replay, results)],
        "delivery string, path string")
    if not folders.take(1):
        return spark.createDataFrame([], "delivery string, line_no int, line string")
    texts = spark.read.text([r["path"] for r in folders.collect()], wholetext=True).select(
        F.col("_metadata.file_path").alias("file_path"), "value")
    named = texts.join(folders.withColumn("load", _load_of("path")), F.col("load") == _load_of("file_path"))
    lines = named.select("delivery", F.posexplode(F.split(F.regexp_replace("value", "\\n\\z", ""), "\\n")))
    return lines.select("delivery", (F.col("pos") + 1).cast("int").alias("line_no"),
                        F.col("col").alias("line"))


def sink_profile_csv(spark: SparkSession, root: str) -> DataFrame:
    """Column profile of the table after every equipment load, read back from its CSV."""
    from landfall.sinks import reports as RPS

    replay, results = _equipment_replay(spark, root, reports=True, name="report-csv")
    paths = [(d, f"{folder}/{RPS.PROFILE_FOLDER}/{RPS.PROFILE_FILE}")
             for d, folder in _report_paths(replay, results)]
    if not paths:
        return spark.createDataFrame(
            [], "delivery string, columnName string, amountOfItems bigint, tableName string")
    folders = spark.createDataFrame(paths, "delivery string, path string")
    csv = spark.read.csv([p for _, p in paths], header=True,
                         schema="columnName string, amountOfItems bigint, tableName string").select(
        "*", F.col("_metadata.file_path").alias("file_path"))
    return csv.join(folders.withColumn("load", _load_of("path")), F.col("load") == _load_of("file_path")).select(
        "delivery", "columnName", "amountOfItems", "tableName")


# -- schema history ------------------------------------------------------------------

def _delivery_schemas(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Good deliveries with what orders them in their table, and their columns with lake types."""
    lake = Lake(spark, root)
    order = lake.good.select("app", "delivery").distinct().join(
        lake.descriptor_identity(), ["app", "delivery"]).filter("table_name != ''").select(
        "app", "table_name", "delivery", TM.date_token(F.col("delivery_date")).alias("day"),
        TM.number_token(F.col("delivery_hour")).alias("hour"),
        TM.number_token(F.col("delivery_version")).alias("version"))
    cols = DL.delivery_columns(lake.landing_files, lake.file_lines, lake.good, scan=lake.descriptors).join(
        order.select("app", "table_name", "delivery"), ["app", "delivery"]).select(
        "app", "table_name", "delivery", "ordinal", "column_name", "lake_type")
    return order, cols


def _consecutive(deliveries: DataFrame) -> DataFrame:
    """Each delivery paired with the previous delivery of its table."""
    w = Window.partitionBy("app", "table_name").orderBy(
        *(F.col(c).asc_nulls_last() for c in ("day", "hour", "version")), "delivery")
    return deliveries.select(
        "app", "table_name", "delivery", F.lag("delivery").over(w).alias("previous")
    ).filter(F.col("previous").isNotNull())


def schema_evolution_log(spark: SparkSession, root: str) -> DataFrame:
    """Columns each good delivery adds or drops against the previous one of its table."""
    order, cols = _delivery_schemas(spark, root)
    pairs = _consecutive(order)
    now = cols.select("app", "table_name", "delivery", "column_name").distinct()
    before = cols.select("app", "table_name", F.col("delivery").alias("previous"),
                         "column_name").distinct()
    added = pairs.join(now, ["app", "table_name", "delivery"]).join(
        before, ["app", "table_name", "previous", "column_name"], "left_anti")
    dropped = pairs.join(before, ["app", "table_name", "previous"]).join(
        now, ["app", "table_name", "delivery", "column_name"], "left_anti")
    return added.select("app", "table_name", "delivery", "column_name",
                        F.lit("added").alias("change")).unionByName(
        dropped.select("app", "table_name", "delivery", "column_name",
                       F.lit("dropped").alias("change")))


def type_drift_log(spark: SparkSession, root: str) -> DataFrame:
    """Columns whose lake type changes between consecutive good deliveries of a table."""
    order, cols = _delivery_schemas(spark, root)
    pairs = _consecutive(order)
    now = cols.groupBy("app", "table_name", "delivery", "column_name").agg(
        F.min_by("lake_type", "ordinal").alias("new_type"))
    before = cols.groupBy("app", "table_name", F.col("delivery").alias("previous"), "column_name").agg(
        F.min_by("lake_type", "ordinal").alias("old_type"))
    both = pairs.join(now, ["app", "table_name", "delivery"]).join(
        before, ["app", "table_name", "previous", "column_name"])
    return both.filter(~F.col("old_type").eqNullSafe(F.col("new_type"))).select(
        "app", "table_name", "delivery", "column_name", "old_type", "new_type")


# -- streaming -------------------------------------------------------------------------

def stream_gate(spark: SparkSession, root: str) -> DataFrame:
    """The gate run continuously over the arriving listing; final verdict per delivery.

    Deliveries are also copied to their areas and reported on, stage by stage.
    """
    return SL.stream_gate(spark, root, run_folder(spark, "stream-gate"), DEFAULT_RUN_TIME).verdicts()


def stream_action_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running action counts per delivery over the streamed lines."""
    return SL.stream_action_counts(spark, root, run_folder(spark, "stream-counts"))


def stream_arrivals_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Landing file arrivals and bytes per UTC hour over the streamed listing."""
    return SL.stream_arrivals_hourly(spark, root, run_folder(spark, "stream-hourly"))


def stream_late_files(spark: SparkSession, root: str) -> DataFrame:
    """Landing files arriving more than a day after their delivery's stamp."""
    return SL.stream_late_files(spark, root, run_folder(spark, "stream-late"))


def stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries loaded continuously as they become ready; one row per committed load."""
    return SL.stream_ingest(spark, root, run_folder(spark, "stream-ingest"))


# Reference SQL (DuckDB) over the input tables, as views under their names.
def _good_tables_sql() -> str:
    """CTEs: good deliveries with their descriptor's table token and order keys."""
    from landfall.operators.gate import GATE_FILES_SQL

    return f"""
{GATE_FILES_SQL},
good AS (SELECT DISTINCT app, delivery FROM gate WHERE delivery_good),
chosen AS (
    SELECT f.app, f.delivery, f.file_name FROM files f JOIN good USING (app, delivery)
    WHERE f.extension = 'des'
    QUALIFY row_number() OVER (PARTITION BY f.app, f.delivery
                               ORDER BY f.modified_at DESC, f.file_id DESC) = 1
),
named AS (
    SELECT app, delivery,
           string_split(replace(regexp_replace(file_name, '\\.[^.]*$', ''), '-', ''), '_') AS t,
           strpos(file_name, '_') > 0 AS has_sep
    FROM chosen
),
tables AS (
    SELECT app, delivery, t[2] AS table_name,
           try_strptime(CASE WHEN regexp_matches(t[3], '^[0-9]{{8}}$') THEN t[3] END, '%d%m%Y') AS d,
           CASE WHEN regexp_matches(t[4], '^[0-9]{{1,18}}$') THEN CAST(t[4] AS BIGINT) END AS h,
           CASE WHEN regexp_matches(t[-1], '^[0-9]{{1,18}}$') THEN CAST(t[-1] AS BIGINT) END AS v
    FROM named WHERE has_sep AND t[2] IS NOT NULL
),
ordered AS (
    SELECT *, row_number() OVER (PARTITION BY app, table_name
                                 ORDER BY d NULLS LAST, h NULLS LAST, v NULLS LAST, delivery) AS pos
    FROM tables
)"""


def _initial_load_sql() -> str:
    stored = ", ".join(f"'{t}'" for t in TB.STORED_TABLES)
    return f"""
WITH {_good_tables_sql()},
first_deliveries AS (
    SELECT * FROM ordered
    WHERE pos = 1 AND NOT (app = '{TB.STORED_APP}' AND table_name IN ({stored}))
)
SELECT x.app, x.table_name, x.delivery, l.file_id, l.line_no
FROM first_deliveries x JOIN files f ON f.app = x.app AND f.delivery = x.delivery AND f.extension = 'dat'
JOIN file_lines l ON l.file_id = f.file_id
"""


INITIAL_LOAD_SQL = _initial_load_sql()


def _schema_history_sql() -> str:
    """CTEs: each good delivery's columns and its table's previous delivery.

    The gate's CTEs already hold the descriptor catalog (``mapped``).
    """
    return f"""
{_good_tables_sql()},
chosen_ids AS (
    SELECT f.app, f.delivery, f.file_id FROM files f JOIN good USING (app, delivery)
    WHERE f.extension = 'des'
    QUALIFY row_number() OVER (PARTITION BY f.app, f.delivery
                               ORDER BY f.modified_at DESC, f.file_id DESC) = 1
),
delivery_columns AS (
    SELECT c.app, c.delivery, m.column_name, m.ordinal, m.lake_type
    FROM chosen_ids c JOIN mapped m ON m.file_id = c.file_id
),
pairs AS (
    SELECT a.app, a.table_name, a.delivery, b.delivery AS previous
    FROM ordered a JOIN ordered b
      ON a.app = b.app AND a.table_name = b.table_name AND b.pos = a.pos - 1
)"""


SCHEMA_EVOLUTION_LOG_SQL = f"""
WITH {_schema_history_sql()}
SELECT p.app, p.table_name, p.delivery, n.column_name, 'added' AS change
FROM pairs p JOIN (SELECT DISTINCT app, delivery, column_name FROM delivery_columns) n
  ON n.app = p.app AND n.delivery = p.delivery
WHERE NOT EXISTS (SELECT 1 FROM delivery_columns o WHERE o.app = p.app
                  AND o.delivery = p.previous AND o.column_name = n.column_name)
UNION ALL
SELECT p.app, p.table_name, p.delivery, o.column_name, 'dropped'
FROM pairs p JOIN (SELECT DISTINCT app, delivery, column_name FROM delivery_columns) o
  ON o.app = p.app AND o.delivery = p.previous
WHERE NOT EXISTS (SELECT 1 FROM delivery_columns n WHERE n.app = p.app
                  AND n.delivery = p.delivery AND n.column_name = o.column_name)
"""

TYPE_DRIFT_LOG_SQL = f"""
WITH {_schema_history_sql()},
first_types AS (
    SELECT app, delivery, column_name, arg_min(lake_type, ordinal) AS lake_type
    FROM delivery_columns GROUP BY ALL
)
SELECT p.app, p.table_name, p.delivery, n.column_name, o.lake_type AS old_type,
       n.lake_type AS new_type
FROM pairs p
JOIN first_types n ON n.app = p.app AND n.delivery = p.delivery
JOIN first_types o ON o.app = p.app AND o.delivery = p.previous AND o.column_name = n.column_name
WHERE o.lake_type IS DISTINCT FROM n.lake_type
"""

TOP_CHANGED_KEYS_SQL = f"""
WITH {_schema_history_sql()},
keyed AS (
    SELECT l.file_id, l.line_no,
           nullif(string_split(regexp_replace(l.line, '\\r$', ''), ';')[k.ordinal + 1], '\\N') AS k
    FROM ordered x
    JOIN (SELECT app, delivery, min(ordinal) AS ordinal FROM delivery_columns
          WHERE column_name = 'own_resource_uuid' GROUP BY ALL) k USING (app, delivery)
    JOIN files f ON f.app = x.app AND f.delivery = x.delivery AND f.extension = 'dat'
    JOIN file_lines l ON l.file_id = f.file_id
    WHERE x.app = '{TB.STORED_APP}' AND x.table_name = 'EQPHYS'
)
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, k) AS INTEGER) AS rank,
       k AS own_resource_uuid, count(*) AS lines
FROM keyed WHERE k IS NOT NULL GROUP BY k
ORDER BY lines DESC, k LIMIT {TOP_KEYS}
"""
