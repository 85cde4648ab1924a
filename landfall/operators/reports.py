"""Load reports and column profiles.

A profile counts the non-null values of every column (an empty string counts
as a value, repeated rows count each time) in one aggregate pass, and can be
turned into ``tableName, columnName, amountOfItems`` rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def column_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row: the non-null count of every column, named after the column."""
    cols = columns if columns is not None else df.columns
    return df.agg(*[F.count(F.col(f"`{c}`")).alias(c) for c in cols])


def profile_transpose(counts: DataFrame, table_name: str) -> DataFrame:
    """Turn one wide row of counts into ``tableName, columnName, amountOfItems`` rows."""
    return counts.unpivot([], counts.columns, "columnName", "amountOfItems").select(
        F.lit(table_name).alias("tableName"),
        "columnName",
        F.col("amountOfItems").cast("bigint").alias("amountOfItems"),
    )


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Profiles of several tables, one row per (table, column)."""
    out = None
    for name, df in tables.items():
        part = profile_transpose(column_counts(df), name)
        out = part if out is None else out.unionByName(part)
    return out


# Reference SQL (DuckDB) over the input tables, as views under their names.
MODEL_COLUMNS = [
    "model_uuid", "manufacturer_uuid", "name", "description", "inactive", "z_code",
    "z_autre_code", "z_com_flag", "z_cryptable", "z_inventoriable", "z_lot", "z_prd_stock_sec",
    "z_famille_hw", "class_id", "z_typologie", "z_val_obso", "z_date_maj_score",
    "z_model_asset", "z_type_asset", "last_update_user", "last_update_date",
]

COLUMN_COUNTS_SQL = (
    "SELECT " + ", ".join(f"count({c}) AS {c}" for c in MODEL_COLUMNS) + " FROM asset_models"
)

PROFILE_TRANSPOSE_SQL = """
SELECT 'equipment' AS tableName, name AS columnName, CAST(value AS BIGINT) AS amountOfItems
FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM equipment) ON COLUMNS(*) INTO NAME name VALUE value)
UNION ALL
SELECT 'asset_models', name, CAST(value AS BIGINT)
FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM asset_models) ON COLUMNS(*) INTO NAME name VALUE value)
UNION ALL
SELECT 'companies', name, CAST(value AS BIGINT)
FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM companies) ON COLUMNS(*) INTO NAME name VALUE value)
UNION ALL
SELECT 'locations', name, CAST(value AS BIGINT)
FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM locations) ON COLUMNS(*) INTO NAME name VALUE value)
"""
