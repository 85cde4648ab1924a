"""Delivery descriptors as one column catalog for the whole landing zone.

A descriptor (``.des``) is ``;``-separated text with a header and one line per
column, in column order. Two header layouts exist; the type is the field under
``DATA_TYPE`` when the header names it, else field 1. All descriptors are read
together, so catalog questions are joins and aggregations, not driver loops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions import text as T
from landfall.functions import types as Y
from landfall.sources.landing import landing_only

BOM = "\ufeff"


def descriptor_files(landing_files: DataFrame) -> DataFrame:
    """Landing files whose extension is exactly ``des``."""
    return landing_only(landing_files).filter(F.col("extension") == F.lit("des"))


def _column_lines(landing_files: DataFrame, file_lines: DataFrame, *names: str) -> DataFrame:
    """One row per descriptor and column: its ordinal, its fields, and where the header has some names.

    Per file, in line order: a leading byte-order mark is dropped from line 1,
    one trailing carriage return from every line, and lines left empty are
    dropped. The first remaining line is the header. Positions count from 1; 0
    means that the header lacks the name.
    """
    des = descriptor_files(landing_files).select("file_id", "delivery")
    lines = file_lines.join(des, "file_id", "left_semi")
    cleaned = T.strip_cr(
        F.when(F.col("line_no") == 1, F.regexp_replace(F.col("line"), "\\A" + BOM, ""))
        .otherwise(F.col("line"))
    )
    kept = lines.select("file_id", "line_no", cleaned.alias("text")).filter(F.col("text") != F.lit(""))
    w = Window.partitionBy("file_id").orderBy("line_no")
    numbered = kept.withColumn("_pos", F.row_number().over(w))
    fields = T.split_fields(F.col("text"))
    header = numbered.filter(F.col("_pos") == 1).select(
        "file_id", *(F.array_position(fields, F.lit(n)).alias(n) for n in names))
    columns = numbered.filter(F.col("_pos") > 1).join(header, "file_id")
    return columns.join(des, "file_id").select(
        "file_id", "delivery", (F.col("_pos") - 1).cast("int").alias("ordinal"), fields.alias("fields"), *names)


def descriptor_scan(landing_files: DataFrame, file_lines: DataFrame) -> DataFrame:
    """Ordered column names and declared source types of every descriptor."""
    columns = _column_lines(landing_files, file_lines, "DATA_TYPE")
    type_index = F.when(F.col("DATA_TYPE") > 0, F.col("DATA_TYPE") - 1).otherwise(F.lit(1))
    return columns.select(
        "file_id", "delivery", "ordinal",
        T.field(F.col("fields"), 0).alias("column_name"),
        T.field(F.col("fields"), type_index.cast("int")).alias("source_type"),
    )


def declared_limits(landing_files: DataFrame, file_lines: DataFrame) -> DataFrame:
    """Columns that may not be null, or whose values have a greatest length.

    Limits stand under ``IS_NULLABLE`` (exactly ``NO``) and
    ``CHARACTER_MAXIMUM_LENGTH`` (ASCII digits only). What the header or the
    line lacks sets no limit.
    """
    null, length = "IS_NULLABLE", "CHARACTER_MAXIMUM_LENGTH"
    columns = _column_lines(landing_files, file_lines, null, length)
    named = lambda name: F.when(F.col(name) > 0, T.field(F.col("fields"), (F.col(name) - 1).cast("int")))
    digits = F.when(named(length).rlike("^[0-9]+\\z"), named(length))
    return columns.select(
        F.col("file_id").alias("des_file_id"), "ordinal", T.field(F.col("fields"), 0).alias("column_name"),
        F.coalesce(named(null) == F.lit("NO"), F.lit(False)).alias("required"),
        digits.try_cast("bigint").alias("max_length"),
    ).filter(F.col("required") | F.col("max_length").isNotNull())


def descriptor_type_mapping(scan: DataFrame) -> DataFrame:
    """Lake type and stored Spark type of every descriptor column."""
    lake = Y.lake_type(F.col("source_type"))
    return scan.select(
        "file_id", "ordinal", "column_name", "source_type",
        lake.alias("lake_type"),
        Y.spark_type_name(lake).alias("spark_type"),
    )


def descriptor_key_inference(landing_files: DataFrame, scan: DataFrame) -> DataFrame:
    """Each descriptor's key guess: first column whose lower-cased name has 'name' or 'id'.

    Descriptors with no such column (or no column at all) get a null key.
    """
    lowered = F.lower(F.col("column_name"))
    candidates = (
        scan.filter(lowered.contains("name") | lowered.contains("id"))
        .groupBy("file_id")
        .agg(F.min_by("column_name", "ordinal").alias("key_column"))
    )
    des = descriptor_files(landing_files).select("file_id", "delivery")
    return des.join(candidates, "file_id", "left").select("file_id", "delivery", "key_column")


def descriptor_schema(landing_files: DataFrame, scan: DataFrame) -> DataFrame:
    """Column count and ``name TYPE, ...`` schema text of every descriptor."""
    mapped = descriptor_type_mapping(scan)
    entry = F.concat_ws(" ", F.col("column_name"), F.coalesce(F.col("lake_type"), F.lit("NULL")))
    per_file = mapped.groupBy("file_id").agg(
        F.count("*").cast("int").alias("column_count"),
        F.array_join(
            F.transform(
                F.array_sort(F.collect_list(F.struct("ordinal", entry.alias("e")))),
                lambda s: s["e"],
            ),
            ", ",
        ).alias("schema_text"),
    )
    des = descriptor_files(landing_files).select("file_id", "delivery")
    return des.join(per_file, "file_id", "left").select(
        "file_id", "delivery",
        F.coalesce(F.col("column_count"), F.lit(0)).cast("int").alias("column_count"),
        F.coalesce(F.col("schema_text"), F.lit("")).alias("schema_text"),
    )


def descriptor_distinct_types(scan: DataFrame) -> DataFrame:
    """Distinct non-null source types of each descriptor, with their column counts."""
    return (
        scan.filter(F.col("source_type").isNotNull())
        .groupBy("file_id", "source_type")
        .agg(F.count("*").alias("columns_using"))
    )


# Reference SQL (DuckDB) over the input tables, as views under their names.
DESCRIPTOR_COLUMNS_SQL = """
des AS (
    SELECT file_id, string_split(path, '/')[-2] AS delivery, string_split(path, '/')[-3] AS app
    FROM landing_files
    WHERE zone = 'landing'
      AND regexp_extract(string_split(path, '/')[-1], '\\.([^.]*)$', 1) = 'des'
),
cleaned AS (
    SELECT l.file_id, l.line_no,
           regexp_replace(CASE WHEN l.line_no = 1 THEN regexp_replace(l.line, '^\\x{FEFF}', '')
                               ELSE l.line END, '\\r$', '') AS text
    FROM file_lines l JOIN des USING (file_id)
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY line_no) AS pos
    FROM cleaned WHERE text <> ''
),
headers AS (
    SELECT file_id, coalesce(list_position(string_split(text, ';'), 'DATA_TYPE'), 2) AS type_pos
    FROM numbered WHERE pos = 1
),
scan AS (
    SELECT n.file_id, d.delivery, d.app, CAST(n.pos - 1 AS INTEGER) AS ordinal,
           string_split(n.text, ';')[1] AS column_name,
           string_split(n.text, ';')[h.type_pos] AS source_type
    FROM numbered n JOIN headers h USING (file_id) JOIN des d USING (file_id)
    WHERE n.pos > 1
),
mapped AS (
    SELECT *,
           CASE WHEN source_type IN ('char', 'nchar', 'varchar', 'nvarchar', 'ntext', 'datetime',
                                     'timestamp', 'image', 'binary', 'varbinary', 'text')
                THEN 'STRING'
                WHEN source_type = 'money' THEN 'DOUBLE'
                ELSE upper(source_type) END AS lake_type
    FROM scan
)"""

DESCRIPTOR_SCAN_SQL = f"""
WITH {DESCRIPTOR_COLUMNS_SQL}
SELECT file_id, delivery, ordinal, column_name, source_type FROM scan
"""

DESCRIPTOR_TYPE_MAPPING_SQL = f"""
WITH {DESCRIPTOR_COLUMNS_SQL}
SELECT file_id, ordinal, column_name, source_type, lake_type,
       CASE lake_type WHEN 'STRING' THEN 'string' WHEN 'DOUBLE' THEN 'double'
                      WHEN 'INT' THEN 'int' WHEN 'SMALLINT' THEN 'smallint'
                      WHEN 'FLOAT' THEN 'float' WHEN 'BIGINT' THEN 'bigint' END AS spark_type
FROM mapped
"""

DESCRIPTOR_KEY_INFERENCE_SQL = f"""
WITH {DESCRIPTOR_COLUMNS_SQL},
keys AS (
    SELECT file_id, arg_min(column_name, ordinal) AS key_column FROM scan
    WHERE contains(lower(column_name), 'name') OR contains(lower(column_name), 'id')
    GROUP BY file_id
)
SELECT des.file_id, des.delivery, keys.key_column FROM des LEFT JOIN keys USING (file_id)
"""

DESCRIPTOR_SCHEMA_SQL = f"""
WITH {DESCRIPTOR_COLUMNS_SQL},
texts AS (
    SELECT file_id, CAST(count(*) AS INTEGER) AS column_count,
           string_agg(column_name || ' ' || coalesce(lake_type, 'NULL'), ', ' ORDER BY ordinal)
               AS schema_text
    FROM mapped GROUP BY file_id
)
SELECT des.file_id, des.delivery, CAST(coalesce(column_count, 0) AS INTEGER) AS column_count,
       coalesce(schema_text, '') AS schema_text
FROM des LEFT JOIN texts USING (file_id)
"""

DESCRIPTOR_DISTINCT_TYPES_SQL = f"""
WITH {DESCRIPTOR_COLUMNS_SQL}
SELECT file_id, source_type, count(*) AS columns_using
FROM scan WHERE source_type IS NOT NULL GROUP BY ALL
"""
