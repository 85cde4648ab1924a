"""The delivery gate: five checks over the whole landing zone at once.

Each stage is a semi- or anti-join, or a per-delivery aggregate joined back,
over the full file listing; no directory is listed twice and no file name is
searched linearly. Stage 0 checks the registries and only reports.

Stages and their codes:

* 0 ``100`` - a registry declares a type outside the allow-list (report only)
* 1 ``xxx`` - the file's table token is not registered for its application
* 2 ``110``/``111``/``112`` - the delivery lacks a descriptor, data, or both
* 3 ``101`` - the file name already exists in the lake's raw area
* 4 ``100`` - a descriptor of the delivery declares a type outside the allow-list
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions import types as Y
from landfall.sources import descriptors as D
from landfall.sources import landing as L
from landfall.sources import registry as R
from landfall.sources.landing import LAKE, landing_only, with_path_parts

STAGE_CODES = {1: "xxx", 3: "101", 4: "100"}
REGISTRY_TYPE_CODE = "100"
MAX_COMMENTARY = 255


def registry_type_violations(registry_lines: DataFrame) -> DataFrame:
    """Stage 0: declared registry types outside the allow-list, per application."""
    return (
        R.registry_types(registry_lines)
        .filter(~Y.is_allowed_type(F.col("source_type")))
        .select("app", "source_type", F.lit(REGISTRY_TYPE_CODE).alias("error_code"))
    )


def file_name_violations(landing_files: DataFrame, registry_lines: DataFrame) -> DataFrame:
    """Stage 1: files whose name's second '_' token is not a registered table."""
    files = landing_only(landing_files)
    registered = R.registry_tables(registry_lines).select(
        F.col("app").alias("_app"), F.col("table_token")
    )
    token = F.when(
        F.col("file_name").contains("_"), F.get(F.split(F.col("file_name"), "_", -1), F.lit(1))
    )
    judged = files.withColumn("_token", token)
    cond = (judged["app"] == registered["_app"]) & (judged["_token"] == registered["table_token"])
    return judged.join(registered, cond, "left_anti").select(
        "file_id", "app", "delivery", "file_name", F.lit(STAGE_CODES[1]).alias("error_code")
    )


def file_pair_violations(landing_files: DataFrame) -> DataFrame:
    """Stage 2: every file of a delivery that lacks a descriptor, data, or both."""
    files = landing_only(landing_files)
    kinds = files.groupBy("app", "delivery").agg(
        F.bool_or(F.col("extension") == F.lit("des")).alias("has_des"),
        F.bool_or(F.col("extension") == F.lit("dat")).alias("has_dat"),
    )
    code = (
        F.when(F.col("has_dat") & ~F.col("has_des"), F.lit("110"))
        .when(F.col("has_des") & ~F.col("has_dat"), F.lit("111"))
        .when(~F.col("has_des") & ~F.col("has_dat"), F.lit("112"))
    )
    failing = kinds.select("app", "delivery", code.alias("error_code")).filter(
        F.col("error_code").isNotNull()
    )
    return files.join(failing, ["app", "delivery"]).select(
        "file_id", "app", "delivery", "file_name", "error_code"
    )


def already_loaded_violations(landing_files: DataFrame) -> DataFrame:
    """Stage 3: landing files whose name is the name of any file in the lake."""
    files = landing_only(landing_files)
    lake_names = (
        with_path_parts(landing_files.filter(F.col("zone") == F.lit(LAKE)))
        .select("file_name")
        .distinct()
    )
    return files.join(lake_names, "file_name", "left_semi").select(
        "file_id", "app", "delivery", "file_name", F.lit(STAGE_CODES[3]).alias("error_code")
    )


def descriptor_type_violations(landing_files: DataFrame, file_lines: DataFrame,
                               scan: DataFrame | None = None) -> DataFrame:
    """Stage 4: every file of a delivery whose descriptor declares a refused type.

    ``scan`` is a descriptor catalog already at hand (``descriptor_scan``).
    """
    files = landing_only(landing_files)
    if scan is None:
        scan = D.descriptor_scan(landing_files, file_lines)
    refused = (
        scan.filter(~Y.is_allowed_type(F.col("source_type")))
        .select("file_id")
        .join(files.select("file_id", "app", "delivery"), "file_id")
        .select("app", "delivery")
        .distinct()
    )
    return files.join(refused, ["app", "delivery"]).select(
        "file_id", "app", "delivery", "file_name", F.lit(STAGE_CODES[4]).alias("error_code")
    )


def stage_violations(landing_files: DataFrame, file_lines: DataFrame, registry_lines: DataFrame,
                     scan: DataFrame | None = None) -> DataFrame:
    """All failures of stages 1 to 4: one row per (file, failed stage)."""
    parts = [
        (1, file_name_violations(landing_files, registry_lines)),
        (2, file_pair_violations(landing_files)),
        (3, already_loaded_violations(landing_files)),
        (4, descriptor_type_violations(landing_files, file_lines, scan)),
    ]
    out = None
    for stage, df in parts:
        df = df.select("file_id", F.lit(stage).alias("stage"), "error_code")
        out = df if out is None else out.unionByName(df)
    return out


def gate_files(landing_files: DataFrame, file_lines: DataFrame, registry_lines: DataFrame,
               scan: DataFrame | None = None) -> DataFrame:
    """Each landing file's first failing stage and its delivery's verdict."""
    files = landing_only(landing_files)
    first = (
        stage_violations(landing_files, file_lines, registry_lines, scan)
        .groupBy("file_id")
        .agg(F.min(F.struct("stage", "error_code")).alias("_first"))
    )
    judged = files.join(first, "file_id", "left").select(
        "file_id", "app", "delivery", "file_name",
        F.col("_first.stage").cast("int").alias("failed_stage"),
        F.col("_first.error_code").alias("error_code"),
    )
    verdicts = judged.groupBy("app", "delivery").agg(
        (~F.bool_or(F.col("failed_stage").isNotNull())).alias("delivery_good")
    )
    return judged.join(verdicts, ["app", "delivery"]).select(
        "file_id", "app", "delivery", "file_name", "failed_stage", "error_code", "delivery_good"
    )


def good_deliveries(gate: DataFrame) -> DataFrame:
    """(app, delivery) pairs whose every landing file passes the gate."""
    return gate.filter(F.col("delivery_good")).select("app", "delivery").distinct()


def delivery_verdicts(gate: DataFrame) -> DataFrame:
    """One row per delivery: good or not, and the lowest stage any file fails."""
    return gate.groupBy("app", "delivery").agg(
        F.bool_and(F.col("delivery_good")).alias("good"),
        F.min("failed_stage").cast("int").alias("first_failed_stage"),
    )


def route(landing_files: DataFrame, gate: DataFrame) -> DataFrame:
    """Area of each delivery: good only when all its files pass; with its file count."""
    return gate.groupBy("app", "delivery").agg(
        F.when(F.bool_and(F.col("delivery_good")), F.lit("good")).otherwise(F.lit("bad")).alias("area"),
        F.count("*").alias("files"),
    )


def _commentary(names: F.Column) -> F.Column:
    return F.substring(F.array_join(F.array_sort(names), ", "), 1, MAX_COMMENTARY)


def stage_report(landing_files: DataFrame, file_lines: DataFrame, registry_lines: DataFrame,
                 run_time: str) -> DataFrame:
    """Audit rows: one OK or KO row per landing delivery and stage 0 to 4.

    Each stage is judged on all files, whatever earlier stages decided.
    ``run_time`` is a 'yyyy-MM-dd HH:mm:ss' text; it is written in ISO form.
    """
    files = landing_only(landing_files)
    deliveries = files.select("app", "delivery").distinct()
    grid = deliveries.select(
        "app", "delivery", F.explode(F.array(*[F.lit(s) for s in range(5)])).alias("stage")
    )

    per_file = stage_violations(landing_files, file_lines, registry_lines).join(
        files.select("file_id", "app", "delivery", "file_name"), "file_id"
    )
    file_stages = per_file.groupBy("app", "delivery", "stage").agg(
        F.min("error_code").alias("code"),
        _commentary(F.collect_set("file_name")).alias("commentary"),
    )
    registry = registry_type_violations(registry_lines).groupBy("app").agg(
        F.first("error_code").alias("code"),
        _commentary(F.collect_set("source_type")).alias("commentary"),
    )
    stage0 = deliveries.join(registry, "app").select(
        "app", "delivery", F.lit(0).alias("stage"), "code", "commentary"
    )
    failures = file_stages.unionByName(stage0)
    report_date = F.date_format(F.to_timestamp_ntz(F.lit(run_time)), "yyyy-MM-dd'T'HH:mm:ss")
    ko = F.col("code").isNotNull()
    return grid.join(failures, ["app", "delivery", "stage"], "left").select(
        report_date.alias("report_date"),
        "app", "delivery", "stage",
        F.when(ko, F.lit("KO")).otherwise(F.lit("OK")).alias("result"),
        F.coalesce(F.col("code"), F.lit("")).alias("error_code"),
        F.coalesce(F.col("commentary"), F.lit("")).alias("commentary"),
    )


# Reference SQL (DuckDB) over the input tables, as views under their names.
_ALLOWED_SQL = ", ".join(f"'{t}'" for t in Y.ALLOWED_SOURCE_TYPES)

GATE_VIOLATIONS_SQL = f"""
{L.LANDING_PARTS_SQL},
{D.DESCRIPTOR_COLUMNS_SQL},
files AS (SELECT * FROM landing WHERE zone = 'landing'),
registered AS (
    SELECT DISTINCT app AS r_app, string_split(line, ';')[1] AS token
    FROM registry_lines WHERE registry = 'application' AND line_no <> 1
),
kinds AS (
    SELECT app, delivery, bool_or(extension = 'des') AS has_des, bool_or(extension = 'dat') AS has_dat
    FROM files GROUP BY app, delivery
),
refused AS (
    SELECT DISTINCT f.app, f.delivery FROM scan s JOIN files f USING (file_id)
    WHERE s.source_type IS NULL OR s.source_type NOT IN ({_ALLOWED_SQL})
),
violations AS (
    SELECT file_id, 1 AS stage, 'xxx' AS error_code FROM files f
    WHERE NOT EXISTS (SELECT 1 FROM registered r WHERE r.r_app = f.app AND strpos(f.file_name, '_') > 0
                      AND r.token = string_split(f.file_name, '_')[2])
    UNION ALL
    SELECT file_id, 2, CASE WHEN has_dat AND NOT has_des THEN '110'
                            WHEN has_des AND NOT has_dat THEN '111' ELSE '112' END
    FROM files JOIN kinds USING (app, delivery) WHERE NOT (has_des AND has_dat)
    UNION ALL
    SELECT file_id, 3, '101' FROM files
    WHERE file_name IN (SELECT file_name FROM landing WHERE zone = 'lake')
    UNION ALL
    SELECT file_id, 4, '100' FROM files JOIN refused USING (app, delivery)
)"""

GATE_FILE_NAMES_SQL = f"""
WITH {GATE_VIOLATIONS_SQL}
SELECT file_id, app, delivery, file_name, error_code
FROM violations JOIN files USING (file_id) WHERE stage = 1
"""

GATE_FILE_PAIRS_SQL = f"""
WITH {GATE_VIOLATIONS_SQL}
SELECT file_id, app, delivery, error_code FROM violations JOIN files USING (file_id) WHERE stage = 2
"""

GATE_ALREADY_LOADED_SQL = f"""
WITH {GATE_VIOLATIONS_SQL}
SELECT file_id, app, delivery, file_name, error_code
FROM violations JOIN files USING (file_id) WHERE stage = 3
"""

GATE_DESCRIPTOR_TYPES_SQL = f"""
WITH {GATE_VIOLATIONS_SQL}
SELECT file_id, app, delivery, error_code FROM violations JOIN files USING (file_id) WHERE stage = 4
"""

GATE_REGISTRY_TYPES_SQL = f"""
SELECT DISTINCT app, string_split(line, ';')[3] AS source_type, '100' AS error_code
FROM registry_lines
WHERE registry = 'table' AND line_no <> 1 AND len(string_split(line, ';')) >= 3
  AND string_split(line, ';')[3] NOT IN ({_ALLOWED_SQL})
"""

GATE_FILES_SQL = f"""
{GATE_VIOLATIONS_SQL},
firsts AS (
    SELECT file_id, min(stage) AS failed_stage, arg_min(error_code, stage) AS error_code
    FROM violations GROUP BY file_id
),
judged AS (
    SELECT f.file_id, f.app, f.delivery, f.file_name, CAST(v.failed_stage AS INTEGER) AS failed_stage,
           v.error_code
    FROM files f LEFT JOIN firsts v USING (file_id)
),
gate AS (
    SELECT *, bool_and(failed_stage IS NULL) OVER (PARTITION BY app, delivery) AS delivery_good
    FROM judged
)"""

GATE_LANDING_ZONE_SQL = f"""
WITH {GATE_FILES_SQL}
SELECT file_id, app, delivery, file_name, failed_stage, error_code, delivery_good FROM gate
"""

GATE_ROUTE_SQL = f"""
WITH {GATE_FILES_SQL}
SELECT app, delivery, CASE WHEN bool_and(delivery_good) THEN 'good' ELSE 'bad' END AS area,
       count(*) AS files
FROM gate GROUP BY app, delivery
"""

GATE_STAGE_REPORT_SQL = f"""
WITH {GATE_VIOLATIONS_SQL},
deliveries AS (SELECT DISTINCT app, delivery FROM files),
grid AS (SELECT app, delivery, s AS stage FROM deliveries, range(5) t(s)),
file_stages AS (
    SELECT f.app, f.delivery, v.stage, min(v.error_code) AS code,
           substr(string_agg(DISTINCT f.file_name, ', ' ORDER BY f.file_name), 1, {MAX_COMMENTARY})
               AS commentary
    FROM violations v JOIN files f USING (file_id) GROUP BY ALL
),
registry AS (
    SELECT app, '100' AS code,
           substr(string_agg(DISTINCT source_type, ', ' ORDER BY source_type), 1, {MAX_COMMENTARY})
               AS commentary
    FROM ({GATE_REGISTRY_TYPES_SQL}) GROUP BY app
),
failures AS (
    SELECT * FROM file_stages
    UNION ALL
    SELECT d.app, d.delivery, 0, r.code, r.commentary FROM deliveries d JOIN registry r USING (app)
)
SELECT '2026-01-01T00:00:00' AS report_date, g.app, g.delivery, CAST(g.stage AS INTEGER) AS stage,
       CASE WHEN f.code IS NULL THEN 'OK' ELSE 'KO' END AS result,
       coalesce(f.code, '') AS error_code, coalesce(f.commentary, '') AS commentary
FROM grid g LEFT JOIN failures f USING (app, delivery, stage)
"""
