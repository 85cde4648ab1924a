"""Parameter registries: the tables each application expects and their types.

``registry_lines`` holds two registries per application, line by line:
``application`` (``TABLE_NAME;DESCRIPTION;OWNER``) and ``table``
(``TABLE_NAME;COLUMN_NAME;DATA_TYPE;IS_NULLABLE``). Line 1 is the header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions import text as T


def registry_body(registry_lines: DataFrame, registry: str) -> DataFrame:
    """Lines of one registry kind without the header line."""
    return registry_lines.filter(
        (F.col("registry") == F.lit(registry)) & (F.col("line_no") != 1)
    )


def registry_tables(registry_lines: DataFrame) -> DataFrame:
    """Distinct expected table tokens per application, with how often each is listed."""
    body = registry_body(registry_lines, "application")
    token = T.field(T.split_fields(F.col("line")), 0)
    return body.groupBy("app", token.alias("table_token")).agg(F.count("*").alias("listed"))


def registry_types(registry_lines: DataFrame) -> DataFrame:
    """Distinct declared types per application's table registry (field 2)."""
    body = registry_body(registry_lines, "table")
    fields = T.split_fields(F.col("line"))
    return (
        body.filter(F.size(fields) >= 3)
        .groupBy("app", T.field(fields, 2).alias("source_type"))
        .agg(F.count("*").alias("columns_declared"))
    )


# Reference SQL (DuckDB) over the input tables, as views under their names.
REGISTRY_TABLES_SQL = """
SELECT app, string_split(line, ';')[1] AS table_token, count(*) AS listed
FROM registry_lines WHERE registry = 'application' AND line_no <> 1
GROUP BY ALL
"""

REGISTRY_TYPES_SQL = """
SELECT app, string_split(line, ';')[3] AS source_type, count(*) AS columns_declared
FROM registry_lines
WHERE registry = 'table' AND line_no <> 1 AND len(string_split(line, ';')) >= 3
GROUP BY ALL
"""
