"""Data lines of deliveries, read against their descriptors.

A ``.dat`` line is an action (``I``, ``U``, ``D`` or anything else) followed by
the descriptor's columns in order, ``;``-separated, with no header and no
quoting. ``\\N`` is null, an empty field stays an empty string, short lines get
nulls and extra fields are ignored.

Descriptor metadata (one small row per delivery) is joined to the lines; the
lines themselves never leave the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions import text as T
from landfall.functions import types as Y
from landfall.sources import descriptors as D
from landfall.sources.landing import landing_only, latest_per_path


def data_files(landing_files: DataFrame, deliveries: DataFrame | None = None,
               latest_only: bool = False) -> DataFrame:
    """Landing files with extension exactly ``dat``, optionally of some deliveries.

    ``latest_only`` keeps one row per path (a re-sent file counts once).
    """
    files = landing_only(landing_files)
    if latest_only:
        files = latest_per_path(files)
    files = files.filter(F.col("extension") == F.lit("dat"))
    if deliveries is not None:
        files = files.join(deliveries.select("app", "delivery"), ["app", "delivery"], "left_semi")
    return files


def raw_lines(landing_files: DataFrame, file_lines: DataFrame,
              deliveries: DataFrame | None = None, latest_only: bool = False) -> DataFrame:
    """Data lines with their delivery, after one trailing carriage return is removed."""
    files = data_files(landing_files, deliveries, latest_only).select(
        "file_id", "app", "delivery", "path"
    )
    return file_lines.join(files, "file_id").select(
        "app", "delivery", "file_id", "line_no", T.strip_cr(F.col("line")).alias("text"), "line"
    )


def numbered_lines(landing_files: DataFrame, file_lines: DataFrame, numbers: DataFrame,
                   latest_only: bool = False) -> DataFrame:
    """Data lines of numbered deliveries (app, delivery, seq), each with its delivery's number.

    The listing's part of them is sent to the lines, so the lines are not shuffled.
    """
    files = data_files(landing_files, latest_only=latest_only).join(
        F.broadcast(numbers), ["app", "delivery"]).select("file_id", "seq")
    return file_lines.join(F.broadcast(files), "file_id").select(
        "seq", "file_id", "line_no", T.strip_cr(F.col("line")).alias("text"))


def delivery_descriptor(landing_files: DataFrame, deliveries: DataFrame | None = None) -> DataFrame:
    """The descriptor file of each delivery: its latest .des row by arrival, then file id."""
    des = D.descriptor_files(landing_files)
    if deliveries is not None:
        des = des.join(deliveries.select("app", "delivery"), ["app", "delivery"], "left_semi")
    w = Window.partitionBy("app", "delivery").orderBy(
        F.col("modified_at").desc(), F.col("file_id").desc()
    )
    return (
        des.withColumn("_rn", F.row_number().over(w))
        .filter("_rn = 1")
        .select("app", "delivery", F.col("file_id").alias("des_file_id"),
                F.col("file_name").alias("des_name"))
    )


def delivery_columns(landing_files: DataFrame, file_lines: DataFrame,
                     deliveries: DataFrame | None = None,
                     scan: DataFrame | None = None) -> DataFrame:
    """Columns of each delivery's descriptor: ordinal, name, source and lake types.

    ``scan`` is a descriptor catalog already at hand (``descriptor_scan``).
    """
    des = delivery_descriptor(landing_files, deliveries)
    if scan is None:
        scan = D.descriptor_scan(landing_files, file_lines)
    scan = D.descriptor_type_mapping(scan)
    return des.join(scan.withColumnRenamed("file_id", "des_file_id"), "des_file_id").select(
        "app", "delivery", "des_file_id", "ordinal", "column_name", "source_type",
        "lake_type", "spark_type",
    )


def delivery_layout(landing_files: DataFrame, file_lines: DataFrame, deliveries: DataFrame | None = None,
                    scan: DataFrame | None = None) -> DataFrame:
    """One row per delivery: its column names in order, their count, and its key guess."""
    cols = delivery_columns(landing_files, file_lines, deliveries, scan)
    lowered = F.lower(F.col("column_name"))
    is_key = lowered.contains("name") | lowered.contains("id")
    return cols.groupBy("app", "delivery").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("ordinal", "column_name"))),
            lambda s: s["column_name"],
        ).alias("columns"),
        F.count("*").cast("int").alias("column_count"),
        F.min(F.when(is_key, F.col("ordinal"))).alias("key_ordinal"),
    ).withColumn("key_column", F.get(F.col("columns"), F.col("key_ordinal") - 1))


def split_lines(lines: DataFrame) -> DataFrame:
    """Add the field array and the action (field 0, null for ``\\N``)."""
    return lines.withColumn("fields", T.split_fields(F.col("text"))).withColumn(
        "action", T.null_token(T.field(F.col("fields"), 0))
    )


def scan_delimited(landing_files: DataFrame, file_lines: DataFrame, deliveries: DataFrame,
                   scan: DataFrame | None = None) -> DataFrame:
    """One row per (data line, descriptor column) with the field text of that column."""
    layout = delivery_layout(landing_files, file_lines, deliveries, scan).select(
        "app", "delivery", "columns"
    )
    lines = split_lines(raw_lines(landing_files, file_lines, deliveries))
    joined = lines.join(layout, ["app", "delivery"])
    exploded = joined.select(
        "file_id", "line_no", "delivery", "action", "fields",
        F.posexplode("columns").alias("_pos", "column_name"),
    )
    return exploded.select(
        "file_id", "line_no", "delivery", "action",
        (F.col("_pos") + 1).cast("int").alias("ordinal"),
        "column_name",
        T.null_token(T.field(F.col("fields"), F.col("_pos") + 1)).alias("value"),
    )


def malformed_lines(landing_files: DataFrame, file_lines: DataFrame, deliveries: DataFrame,
                    scan: DataFrame | None = None) -> DataFrame:
    """Data lines whose field count differs from the descriptor's columns plus the action."""
    layout = delivery_layout(landing_files, file_lines, deliveries, scan).select(
        "app", "delivery", "column_count"
    )
    lines = raw_lines(landing_files, file_lines, deliveries)
    counted = lines.join(layout, ["app", "delivery"]).select(
        "file_id", "line_no", "delivery", "line",
        F.size(T.split_fields(F.col("text"))).cast("int").alias("field_count"),
        (F.col("column_count") + 1).cast("int").alias("expected_count"),
    )
    return counted.filter(F.col("field_count") != F.col("expected_count"))


def unknown_action_lines(landing_files: DataFrame, file_lines: DataFrame,
                         deliveries: DataFrame) -> DataFrame:
    """Data lines whose action is not exactly I, U or D (they count as errors)."""
    lines = split_lines(raw_lines(landing_files, file_lines, deliveries))
    raw_action = T.field(F.col("fields"), 0)
    return lines.filter(~raw_action.isin("I", "U", "D")).select(
        "file_id", "line_no", "delivery", "action"
    )


def keyed_lines(landing_files: DataFrame, file_lines: DataFrame, deliveries: DataFrame,
                scan: DataFrame | None = None) -> DataFrame:
    """Data lines of deliveries that have a key guess, with the key field's value."""
    layout = delivery_layout(landing_files, file_lines, deliveries, scan).filter(
        F.col("key_column").isNotNull()
    ).select("app", "delivery", "key_column", "key_ordinal")
    lines = split_lines(raw_lines(landing_files, file_lines, deliveries))
    return lines.join(layout, ["app", "delivery"]).withColumn(
        "key_value", T.null_token(T.field(F.col("fields"), F.col("key_ordinal")))
    )


def null_key_lines(landing_files: DataFrame, file_lines: DataFrame, deliveries: DataFrame,
                   scan: DataFrame | None = None) -> DataFrame:
    """Data lines with no key value (``\\N`` or a short line); an empty key is a key."""
    return keyed_lines(landing_files, file_lines, deliveries, scan).filter(
        F.col("key_value").isNull()
    ).select("file_id", "line_no", "delivery", "key_column", "text")


def type_cast_failures(landing_files: DataFrame, file_lines: DataFrame, deliveries: DataFrame,
                       scan: DataFrame | None = None) -> DataFrame:
    """Non-empty values of numeric columns that do not parse as their lake type.

    Only the numeric columns of a line's own delivery become rows.
    """
    numeric = delivery_columns(landing_files, file_lines, deliveries, scan).filter(
        F.col("lake_type").isin(*Y.NUMERIC_LAKE_TYPES)
    ).groupBy("app", "delivery").agg(
        F.collect_list(F.struct("ordinal", "column_name", "lake_type")).alias("numeric"))
    lines = split_lines(raw_lines(landing_files, file_lines, deliveries)).join(numeric, ["app", "delivery"])
    values = lines.select("file_id", "line_no", "fields", F.inline("numeric")).withColumn(
        "value", T.null_token(T.field(F.col("fields"), F.col("ordinal"))))
    parsed = F.lit(None)
    for lake in Y.NUMERIC_LAKE_TYPES:
        parsed = F.when(F.col("lake_type") == F.lit(lake),
                        Y.text_to_lake(F.col("value"), lake).cast("string")).otherwise(parsed)
    return values.filter((F.col("value") != F.lit("")) & parsed.isNull()).select(
        "file_id", "line_no", "column_name", "lake_type", "value"
    )


def limit_violations(landing_files: DataFrame, file_lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Values that are null where their descriptor forbids it, or longer than it allows.

    One row per line and offending column. A field that a short line lacks is
    null, an empty one is not; length counts characters, whatever the type. Each
    line is judged as a whole, so only offending fields become rows.
    """
    limits = delivery_descriptor(landing_files, deliveries).join(
        D.declared_limits(landing_files, file_lines), "des_file_id").groupBy("app", "delivery").agg(
        F.collect_list(F.struct("ordinal", "column_name", "required", "max_length")).alias("limits"))
    lines = split_lines(raw_lines(landing_files, file_lines, deliveries)).join(limits, ["app", "delivery"])

    def judged(limit):
        value = T.null_token(T.field(F.col("fields"), limit["ordinal"]))
        length = F.length(value).cast("bigint")
        missing = value.isNull() & limit["required"]
        return F.struct(
            limit["ordinal"].alias("ordinal"), limit["column_name"].alias("column_name"),
            F.when(missing, F.lit("null")).when(length > limit["max_length"], F.lit("length")).alias("violation"),
            F.when(~missing, limit["max_length"]).alias("max_length"),
            F.when(~missing, length).alias("value_length"))

    found = F.filter(F.transform("limits", judged), lambda v: v["violation"].isNotNull())
    return lines.select("file_id", "line_no", "delivery", F.inline(found))


def distinct_lines(landing_files: DataFrame, file_lines: DataFrame,
                   deliveries: DataFrame) -> DataFrame:
    """Distinct line texts per delivery with the number of their copies."""
    lines = raw_lines(landing_files, file_lines, deliveries)
    return lines.groupBy("delivery", F.col("text").alias("line")).agg(
        F.count("*").alias("copies")
    )


def action_counts(landing_files: DataFrame, file_lines: DataFrame,
                  deliveries: DataFrame) -> DataFrame:
    """Rows read and I/U/D/other actions per delivery; re-sent files count once.

    The action is the text before the first ';'.
    """
    lines = raw_lines(landing_files, file_lines, deliveries, latest_only=True)
    return count_actions(lines, F.substring_index(F.col("text"), ";", 1), ["app", "delivery"])


def count_actions(lines: DataFrame, action, keys: list[str]) -> DataFrame:
    """One aggregate pass: rows read, inserts, updates, deletes and the rest."""
    return lines.groupBy(*keys).agg(
        F.count("*").alias("rows_read"),
        F.count_if(action == F.lit("I")).alias("inserts"),
        F.count_if(action == F.lit("U")).alias("updates"),
        F.count_if(action == F.lit("D")).alias("deletes"),
        F.count_if(~F.coalesce(action.isin("I", "U", "D"), F.lit(False))).alias("errors"),
    )


def sample_lines(landing_files: DataFrame, file_lines: DataFrame, fraction: float,
                 seed: int) -> DataFrame:
    """Keep each .dat line independently with probability ``fraction``.

    The draw is a seeded hash of the line's identity, so the same seed gives
    the same sample however the data is partitioned.
    """
    dat = data_files(landing_files).select("file_id")
    lines = file_lines.join(dat, "file_id", "left_semi")
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("file_id"), F.col("line_no")), F.lit(1 << 53)) / float(1 << 53)
    return lines.filter(u < F.lit(fraction)).select("file_id", "line_no", "line")


# Reference SQL (DuckDB) over the input tables, as views under their names.
def _good_lines_sql(latest_only: bool) -> str:
    from landfall.operators.gate import GATE_FILES_SQL

    dedupe = ("QUALIFY row_number() OVER (PARTITION BY f.path ORDER BY f.modified_at DESC, "
              "f.file_id DESC) = 1") if latest_only else ""
    return f"""
{GATE_FILES_SQL},
good AS (SELECT DISTINCT app, delivery FROM gate WHERE delivery_good),
dat AS (
    SELECT f.* FROM files f JOIN good USING (app, delivery) WHERE f.extension = 'dat' {dedupe}
),
lines AS (
    SELECT d.app, d.delivery, l.file_id, l.line_no, regexp_replace(l.line, '\\r$', '') AS text
    FROM file_lines l JOIN dat d USING (file_id)
),
split AS (SELECT *, string_split(text, ';') AS fields FROM lines),
chosen_des AS (
    SELECT f.app, f.delivery, f.file_id AS des_file_id FROM files f JOIN good USING (app, delivery)
    WHERE f.extension = 'des'
    QUALIFY row_number() OVER (PARTITION BY f.app, f.delivery
                               ORDER BY f.modified_at DESC, f.file_id DESC) = 1
),
columns AS (
    SELECT c.app, c.delivery, s.ordinal, s.column_name, m.lake_type
    FROM chosen_des c JOIN scan s ON s.file_id = c.des_file_id
    JOIN mapped m ON m.file_id = s.file_id AND m.ordinal = s.ordinal
),
layout AS (
    SELECT app, delivery, count(*) AS column_count,
           min(ordinal) FILTER (WHERE contains(lower(column_name), 'name')
                                   OR contains(lower(column_name), 'id')) AS key_ordinal
    FROM columns GROUP BY app, delivery
)"""


SCAN_DELIMITED_SQL = f"""
WITH {_good_lines_sql(False)}
SELECT s.file_id, s.line_no, s.delivery, nullif(s.fields[1], '\\N') AS action, c.ordinal,
       c.column_name, nullif(s.fields[c.ordinal + 1], '\\N') AS value
FROM split s JOIN columns c USING (app, delivery)
"""

ACTION_COUNTS_SQL = f"""
WITH {_good_lines_sql(True)}
SELECT app, delivery, count(*) AS rows_read,
       count(*) FILTER (WHERE fields[1] = 'I') AS inserts,
       count(*) FILTER (WHERE fields[1] = 'U') AS updates,
       count(*) FILTER (WHERE fields[1] = 'D') AS deletes,
       count(*) FILTER (WHERE fields[1] NOT IN ('I', 'U', 'D')) AS errors
FROM split GROUP BY app, delivery
"""

DISTINCT_ROWS_SQL = f"""
WITH {_good_lines_sql(False)}
SELECT delivery, text AS line, count(*) AS copies FROM lines GROUP BY delivery, text
"""

UNKNOWN_ACTION_LINES_SQL = f"""
WITH {_good_lines_sql(False)}
SELECT file_id, line_no, delivery, nullif(fields[1], '\\N') AS action
FROM split WHERE fields[1] NOT IN ('I', 'U', 'D')
"""

MALFORMED_DATA_LINES_SQL = f"""
WITH {_good_lines_sql(False)}
SELECT s.file_id, s.line_no, s.delivery, CAST(len(s.fields) AS INTEGER) AS field_count,
       CAST(y.column_count + 1 AS INTEGER) AS expected_count
FROM split s JOIN layout y USING (app, delivery)
WHERE len(s.fields) <> y.column_count + 1
"""

REJECT_NULL_KEYS_SQL = f"""
WITH {_good_lines_sql(False)}
SELECT s.file_id, s.line_no, s.delivery, c.column_name AS key_column
FROM split s JOIN layout y USING (app, delivery)
JOIN columns c ON c.app = s.app AND c.delivery = s.delivery AND c.ordinal = y.key_ordinal
WHERE nullif(s.fields[y.key_ordinal + 1], '\\N') IS NULL
"""

TYPE_CAST_FAILURES_SQL = f"""
WITH {_good_lines_sql(False)},
vals AS (
    SELECT s.file_id, s.line_no, c.column_name, c.lake_type,
           nullif(s.fields[c.ordinal + 1], '\\N') AS value
    FROM split s JOIN columns c USING (app, delivery)
    WHERE c.lake_type IN ('INT', 'SMALLINT', 'BIGINT', 'FLOAT', 'DOUBLE')
),
parsed AS (
    SELECT *, regexp_extract(value, '^[ \\t\\n\\r\\f\\v]*([+-]?[0-9]+)[ \\t\\n\\r\\f\\v]*$', 1) AS int_text,
           regexp_extract(value,
               '^[ \\t\\n\\r\\f\\v]*([+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?)[ \\t\\n\\r\\f\\v]*$', 1)
               AS dec_text
    FROM vals WHERE value IS NOT NULL AND value <> ''
)
SELECT file_id, line_no, column_name, lake_type, value FROM parsed
WHERE CASE lake_type
        WHEN 'INT' THEN int_text = '' OR TRY_CAST(int_text AS INTEGER) IS NULL
        WHEN 'SMALLINT' THEN int_text = '' OR TRY_CAST(int_text AS SMALLINT) IS NULL
        WHEN 'BIGINT' THEN int_text = '' OR TRY_CAST(int_text AS BIGINT) IS NULL
        ELSE dec_text = '' END
"""

DECLARED_LIMIT_VIOLATIONS_SQL = f"""
WITH {_good_lines_sql(False)},
des_lines AS (
    SELECT c.app, c.delivery, l.line_no,
           string_split(regexp_replace(CASE WHEN l.line_no = 1 THEN regexp_replace(l.line, '^\\x{{FEFF}}', '')
                                            ELSE l.line END, '\\r$', ''), ';') AS parts
    FROM chosen_des c JOIN file_lines l ON l.file_id = c.des_file_id
),
des_columns AS (
    SELECT *, row_number() OVER (PARTITION BY app, delivery ORDER BY line_no) - 1 AS ordinal,
           first_value(parts) OVER (PARTITION BY app, delivery ORDER BY line_no) AS header
    FROM des_lines WHERE parts <> ['']
),
limits AS (
    SELECT app, delivery, ordinal, parts[1] AS column_name,
           list_contains(header, 'IS_NULLABLE')
               AND parts[list_position(header, 'IS_NULLABLE')] IS NOT DISTINCT FROM 'NO' AS required,
           CASE WHEN list_contains(header, 'CHARACTER_MAXIMUM_LENGTH') THEN
               TRY_CAST(regexp_extract(parts[list_position(header, 'CHARACTER_MAXIMUM_LENGTH')], '^[0-9]+$') AS BIGINT)
           END AS max_length
    FROM des_columns WHERE ordinal > 0
),
vals AS (
    SELECT s.file_id, s.line_no, s.delivery, l.*, nullif(s.fields[l.ordinal + 1], '\\N') AS value
    FROM split s JOIN limits l USING (app, delivery)
)
SELECT file_id, line_no, delivery, CAST(ordinal AS INTEGER) AS ordinal, column_name,
       CASE WHEN value IS NULL THEN 'null' ELSE 'length' END AS violation,
       CASE WHEN value IS NOT NULL THEN max_length END AS max_length,
       CASE WHEN value IS NOT NULL THEN length(value) END AS value_length
FROM vals WHERE (value IS NULL AND required) OR length(value) > max_length
"""

DISTINCT_KEYS_PER_DELIVERY_SQL = f"""
WITH {_good_lines_sql(False)}
SELECT s.app, s.delivery, CAST(count(DISTINCT nullif(s.fields[y.key_ordinal + 1], '\\N')) AS DOUBLE)
           AS approx_keys
FROM split s JOIN layout y USING (app, delivery)
WHERE y.key_ordinal IS NOT NULL AND nullif(s.fields[y.key_ordinal + 1], '\\N') IS NOT NULL
GROUP BY s.app, s.delivery
"""
