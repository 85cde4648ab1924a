"""The landing-zone listing: files, deliveries and their identity tokens.

A delivery is a directory ``/landing/<APP>/<delivery>/`` holding a ``.des``
descriptor and ``.dat`` data files. The lake's raw area is listed in the same
table (zone ``lake``) so the gate can find files that were already loaded.
Names are kept byte for byte: no trimming, no case folding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions import text as T

LANDING = "landing"
LAKE = "lake"


def with_path_parts(landing_files: DataFrame) -> DataFrame:
    """Add delivery, app, file_name and extension parsed from each path."""
    return (
        landing_files
        .withColumn("file_name", T.path_segment(F.col("path"), 1))
        .withColumn("delivery", T.path_segment(F.col("path"), 2))
        .withColumn("app", T.path_segment(F.col("path"), 3))
        .withColumn("extension", T.file_extension(F.col("file_name")))
    )


def landing_only(landing_files: DataFrame) -> DataFrame:
    """Landing-zone files with their path parts."""
    return with_path_parts(landing_files.filter(F.col("zone") == F.lit(LANDING)))


def latest_per_path(files: DataFrame) -> DataFrame:
    """Keep one row per path: the latest by arrival time, then file id.

    A re-sent file appears twice in the listing; the later copy wins.
    """
    w = Window.partitionBy("path").orderBy(F.col("modified_at").desc(), F.col("file_id").desc())
    return files.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def file_manifest(landing_files: DataFrame) -> DataFrame:
    """Every listed file of both zones with delivery, name, extension and size."""
    return with_path_parts(landing_files).select(
        "file_id", "zone", "delivery", "file_name", "extension", "length"
    )


def identity_tokens(name: Column) -> list[Column]:
    """Application, table, date, hour and version tokens of a name stem."""
    tokens = F.split(name, "_", -1)
    n = F.size(tokens)
    has_sep = name.contains("_")
    return [
        F.get(tokens, F.lit(0)).alias("application"),
        F.when(has_sep, F.get(tokens, F.lit(1))).alias("table_name"),
        F.when(has_sep, F.get(tokens, F.lit(2))).alias("delivery_date"),
        F.when(has_sep, F.get(tokens, F.lit(3))).alias("delivery_hour"),
        F.when(has_sep, F.get(tokens, n - 1)).alias("delivery_version"),
    ]


def delivery_identity(landing_files: DataFrame) -> DataFrame:
    """Split each landing file's stem (hyphens removed) into identity tokens."""
    files = landing_only(landing_files)
    stem = F.regexp_replace(T.file_stem(F.col("file_name")), "-", "")
    return files.select(
        "file_id", "app", "delivery", "file_name", "extension", *identity_tokens(stem)
    )


def delivery_discovery(landing_files: DataFrame) -> DataFrame:
    """Landing deliveries ready to load: some .dat file and no empty one.

    For a path listed twice only its latest row counts.
    """
    dat = latest_per_path(landing_only(landing_files)).filter(F.col("extension") == F.lit("dat"))
    return (
        dat.groupBy("app", "delivery")
        .agg(F.min("length").alias("_min_len"), F.countDistinct("path").alias("dat_files"))
        .filter(F.col("_min_len") > 0)
        .select("app", "delivery", "dat_files")
    )


def source_file_name(landing_files: DataFrame, file_lines: DataFrame) -> DataFrame:
    """Tag every line of a landing .dat file with its file's stem, hyphens removed."""
    dat = landing_only(landing_files).filter(F.col("extension") == F.lit("dat"))
    names = dat.select(
        "file_id",
        F.regexp_replace(T.file_stem(F.col("file_name")), "-", "").alias("source_name"),
    )
    return file_lines.select("file_id", "line_no").join(names, "file_id").select(
        "file_id", "line_no", "source_name"
    )


# Reference SQL (DuckDB) over the input tables, as views under their names.
LANDING_PARTS_SQL = """
landing AS (
    SELECT file_id, zone, path, length, modified_at,
           string_split(path, '/')[-1] AS file_name,
           string_split(path, '/')[-2] AS delivery,
           string_split(path, '/')[-3] AS app,
           regexp_extract(string_split(path, '/')[-1], '\\.([^.]*)$', 1) AS extension
    FROM landing_files
)"""

FILE_MANIFEST_SQL = f"""
WITH {LANDING_PARTS_SQL}
SELECT file_id, zone, delivery, file_name, extension, length FROM landing
"""

DELIVERY_IDENTITY_SQL = f"""
WITH {LANDING_PARTS_SQL},
named AS (
    SELECT *, replace(regexp_replace(file_name, '\\.[^.]*$', ''), '-', '') AS stem
    FROM landing WHERE zone = 'landing'
),
tokens AS (SELECT *, string_split(stem, '_') AS t, strpos(stem, '_') > 0 AS has_sep FROM named)
SELECT file_id, app, delivery, file_name, extension,
       t[1] AS application,
       CASE WHEN has_sep THEN t[2] END AS table_name,
       CASE WHEN has_sep THEN t[3] END AS delivery_date,
       CASE WHEN has_sep THEN t[4] END AS delivery_hour,
       CASE WHEN has_sep THEN t[-1] END AS delivery_version
FROM tokens
"""

DELIVERY_DISCOVERY_SQL = f"""
WITH {LANDING_PARTS_SQL},
latest AS (
    SELECT * FROM landing WHERE zone = 'landing'
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, file_id DESC) = 1
)
SELECT app, delivery, count(DISTINCT path) AS dat_files
FROM latest WHERE extension = 'dat'
GROUP BY app, delivery
HAVING min(length) > 0
"""

SOURCE_FILE_NAME_SQL = f"""
WITH {LANDING_PARTS_SQL}
SELECT l.file_id, l.line_no,
       replace(regexp_replace(f.file_name, '\\.[^.]*$', ''), '-', '') AS source_name
FROM file_lines l JOIN landing f USING (file_id)
WHERE f.zone = 'landing' AND f.extension = 'dat'
"""
