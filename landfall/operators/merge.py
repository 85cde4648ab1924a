"""Applying a change batch to a table whose schema may change.

A batch is a delivery's data lines, typed by its descriptor. Each line has an
action: ``I`` insert, ``U`` update, ``D`` delete, anything else an error that is
still applied. Per key, one row survives among the stored rows and the lines:

1. any line whose action is exactly ``D`` removes the key, stored rows included;
2. otherwise the highest action in binary string order wins (``u`` > ``X`` >
   ``U`` > ``I`` > empty), stored rows (no action) last;
3. then lines before stored rows;
4. then smaller values column by column in the batch's column order, nulls last;
5. then the smaller (file id, line number).

The lines are ranked by one window per key and filtered to rank 1, which Spark
plans with a partial group limit before the shuffle, so a key touched by a
large share of the lines is reduced on the map side. By rule 3 stored rows need
no ranking against lines: those of touched keys are simply left out.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions import types as Y

ACTION = "_action"
IS_LINE = "_is_line"
LINE_FILE = "_line_file_id"
LINE_NO = "_line_no"
SOURCE_FILE = "_source_file_id"
SOURCE_LINE = "_source_line_no"
LINEAGE = [SOURCE_FILE, SOURCE_LINE]
REMOVED = "_removed"


@dataclass(frozen=True)
class FieldSpec:
    """A column of a batch's descriptor: its name and lake type."""

    name: str
    lake_type: str | None

    @property
    def spark_type(self) -> str:
        return Y.stored_spark_type(self.lake_type)


def unique_columns(columns: list[FieldSpec]) -> list[FieldSpec]:
    """Keep the first column of each name (a descriptor may repeat a name)."""
    seen: set[str] = set()
    out = []
    for c in columns:
        if c.name not in seen:
            seen.add(c.name)
            out.append(c)
    return out


NULL_SQL = r"'\\N'"


def typed_batch(lines: DataFrame, columns: list[FieldSpec]) -> DataFrame:
    """Type split data lines by their descriptor: field i feeds column ordinal i.

    ``lines`` has ``fields`` (the split line), ``file_id`` and ``line_no``.
    Numbers parse strictly (sign and ASCII digits; decimals for FLOAT/DOUBLE);
    anything else is null. A repeated column name keeps its first position.
    """
    exprs = []
    seen: set[str] = set()
    for i, c in enumerate(columns, start=1):
        if c.name in seen:
            continue
        seen.add(c.name)
        text = f"nullif(get(fields, {i}), {NULL_SQL})"
        exprs.append(f"{Y.text_to_lake_sql(text, c.lake_type)} AS {Y.quote_ident(c.name)}")
    exprs += [
        f"nullif(get(fields, 0), {NULL_SQL}) AS {ACTION}",
        f"true AS {IS_LINE}",
        f"CAST(file_id AS BIGINT) AS {LINE_FILE}",
        f"CAST(line_no AS INT) AS {LINE_NO}",
        f"CAST(file_id AS BIGINT) AS {SOURCE_FILE}",
        f"CAST(line_no AS INT) AS {SOURCE_LINE}",
    ]
    return lines.selectExpr(*exprs)


def conform(stored: DataFrame, columns: list[FieldSpec]) -> DataFrame:
    """Project stored rows onto a batch's schema: add, drop, reorder and convert.

    Columns match by exact name; a column the stored table lacks is null.
    Lineage columns are carried when present.
    """
    types = dict(stored.dtypes)
    exprs = []
    for c in unique_columns(columns):
        if c.name in types:
            value = Y.convert_stored_sql(c.name, types[c.name], c.lake_type)
        else:
            value = f"CAST(NULL AS {c.spark_type})"
        exprs.append(f"{value} AS {Y.quote_ident(c.name)}")
    for name, dtype in ((SOURCE_FILE, "BIGINT"), (SOURCE_LINE, "INT")):
        exprs.append(f"CAST({name if name in types else 'NULL'} AS {dtype}) AS {name}")
    exprs += [
        f"CAST(NULL AS STRING) AS {ACTION}",
        f"false AS {IS_LINE}",
        f"CAST(NULL AS BIGINT) AS {LINE_FILE}",
        f"CAST(NULL AS INT) AS {LINE_NO}",
    ]
    return stored.selectExpr(*exprs)


def preference_sql(columns: list[FieldSpec], deletes_first: bool) -> str:
    """ORDER BY text of the survivor rule, best row first."""
    order = []
    if deletes_first:
        order.append(f"coalesce({ACTION} = 'D', false) DESC")
    order += [f"{ACTION} DESC NULLS LAST", f"{IS_LINE} DESC"]
    order += [f"{Y.quote_ident(c.name)} ASC NULLS LAST" for c in unique_columns(columns)]
    order += [f"{LINE_FILE} ASC NULLS LAST", f"{LINE_NO} ASC NULLS LAST"]
    return ", ".join(order)


def survivors(rows: DataFrame, key: str, columns: list[FieldSpec], deletes_first: bool) -> DataFrame:
    """Rank rows per key by the survivor rule and keep the first."""
    rank = (f"row_number() OVER (PARTITION BY {Y.quote_ident(key)} "
            f"ORDER BY {preference_sql(columns, deletes_first)}) AS _rank")
    return rows.selectExpr("*", rank).filter("_rank = 1").drop("_rank")


def key_changes(batch: DataFrame, key: str, columns: list[FieldSpec]) -> DataFrame:
    """What a batch makes of each key it touches: the row that survives, or the key's removal."""
    out = [Y.quote_ident(c.name) for c in unique_columns(columns)] + LINEAGE
    return survivors(batch, key, columns, deletes_first=True).selectExpr(
        *out, f"coalesce({ACTION} = 'D', false) AS {REMOVED}")


def merge_batch(stored: DataFrame, batch: DataFrame, key: str, columns: list[FieldSpec],
                unique: bool = False) -> DataFrame:
    """Apply a typed batch to stored rows: the new table, one row per key.

    Lines without a key must have been set aside. The result has the batch's
    columns followed by the lineage of each row (the line it came from, or the
    lineage it already had).

    A line always beats a stored row, so lines are ranked among themselves and
    stored rows of the keys they touch drop out. ``unique`` says that no two
    stored rows share a key; otherwise those are reduced to one first.
    """
    rows = conform(stored, columns)
    if not unique:
        rows = survivors(rows, key, columns, deletes_first=False)
    k = Y.quote_ident(key)
    out = [Y.quote_ident(c.name) for c in unique_columns(columns)] + LINEAGE
    touched = batch.selectExpr(f"{k} AS _touched_key")
    untouched = rows.join(touched, F.col(k) == F.col("_touched_key"), "left_anti")
    kept = key_changes(batch, key, columns).filter(f"NOT {REMOVED}").drop(REMOVED)
    return untouched.selectExpr(*out).unionByName(kept)


def apply_deletes(stored: DataFrame, batch: DataFrame, key: str, columns: list[FieldSpec]) -> DataFrame:
    """Remove every stored row and line whose key has a ``D`` line; null keys stay."""
    rows = conform(stored, columns).unionByName(batch)
    deleted = batch.filter(F.col(ACTION) == F.lit("D")).select(F.col(f"`{key}`").alias("_deleted")).distinct()
    return rows.join(deleted, F.col(f"`{key}`") == F.col("_deleted"), "left_anti")


def apply_upserts(stored: DataFrame, batch: DataFrame, key: str, columns: list[FieldSpec]) -> DataFrame:
    """One row per key (null keys form one group), with ``D`` only an action string."""
    rows = conform(stored, columns).unionByName(batch)
    return survivors(rows, key, columns, deletes_first=False)


def union_evolving(left: DataFrame, right: DataFrame) -> DataFrame:
    """Union by column name: missing columns are null; left columns first.

    A column whose type differs is converted to the left side's type first.
    """
    ltypes = dict(left.dtypes)
    right_cols = []
    for name, dtype in right.dtypes:
        if name in ltypes and ltypes[name] != dtype:
            right_cols.append(F.col(f"`{name}`").try_cast(ltypes[name]).alias(name))
        else:
            right_cols.append(F.col(f"`{name}`"))
    return left.unionByName(right.select(*right_cols), allowMissingColumns=True)


def initial_load(batch: DataFrame, columns: list[FieldSpec]) -> DataFrame:
    """First load of a table: every line becomes a row, the action dropped.

    ``D`` lines, null keys and repeated lines are all kept.
    """
    return batch.select(*[F.col(f"`{c.name}`") for c in unique_columns(columns)], *LINEAGE)


def order_key_sql(fields: str, ordinals: str, types: str) -> str:
    """SQL for a line's value order key under its own descriptor's types.

    ``ordinals`` and ``types`` are per-row arrays (the positions of the
    descriptor's distinct column names and their lake types). Each element is
    ``(is null, sortable text, number)``: integers become offset, zero-padded
    text; FLOAT and DOUBLE compare as doubles; text compares as it is. Arrays
    of such structs sort like the batch's columns compared one by one with
    nulls last, so lines of many deliveries can share one ranking.
    """
    text = f"nullif(get({fields}, c.{ordinals}), {NULL_SQL})"
    integer = f"regexp_extract({text}, r'{Y._INTEGER_TEXT}', 1)"
    decimal = f"regexp_extract({text}, r'{Y._DECIMAL_TEXT}', 1)"
    int_value = (f"CASE c.{types} WHEN 'INT' THEN try_cast({integer} AS INT) "
                 f"WHEN 'SMALLINT' THEN try_cast({integer} AS SMALLINT) "
                 f"WHEN 'BIGINT' THEN try_cast({integer} AS BIGINT) END")
    num_value = (f"CASE c.{types} WHEN 'FLOAT' THEN CAST(try_cast({decimal} AS FLOAT) AS DOUBLE) "
                 f"WHEN 'DOUBLE' THEN try_cast({decimal} AS DOUBLE) END")
    is_int = f"c.{types} IN ('INT', 'SMALLINT', 'BIGINT')"
    is_num = f"c.{types} IN ('FLOAT', 'DOUBLE')"
    padded = (f"lpad(CAST(CAST({int_value} AS DECIMAL(20, 0)) + 9223372036854775808 AS STRING), "
              f"20, '0')")
    value_text = f"CASE WHEN {is_int} THEN {padded} WHEN {is_num} THEN NULL ELSE {text} END"
    value_num = f"CASE WHEN {is_num} THEN {num_value} END"
    is_null = (f"CASE WHEN {is_int} THEN {int_value} IS NULL WHEN {is_num} THEN {num_value} IS NULL "
               f"ELSE {text} IS NULL END")
    return (f"transform(arrays_zip({ordinals}, {types}), c -> named_struct("
            f"'n', {is_null}, 's', {value_text}, 'd', {value_num}))")
