"""Data-quality checks over the stored tables and the landing zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions import time as TM
from landfall.operators.mart import EQUIPMENT_LOOKUPS, LOCATION_LOOKUPS, MODEL_LOOKUPS
from landfall.sources.landing import landing_only

# Stored tables and their lookup code columns: table -> {column: code list}.
LOOKUP_COLUMNS = {
    "equipment": EQUIPMENT_LOOKUPS,
    "asset_models": MODEL_LOOKUPS,
    "locations": LOCATION_LOOKUPS,
}
# Stored tables and their key columns.
STORED_KEYS = {
    "equipment": "own_resource_uuid",
    "asset_models": "model_uuid",
    "companies": "company_uuid",
    "locations": "location_uuid",
}


def lookup_coverage(tables: dict[str, DataFrame], code_lists: DataFrame) -> DataFrame:
    """Per lookup code column: coded rows, rows whose code is in no list entry, distinct misses.

    Each table is read once: its code columns are unpivoted and matched
    against the (small, broadcast) set of list ids.
    """
    ids = code_lists.select("list_name", F.col("id").alias("code")).distinct().withColumn(
        "_known", F.lit(True)
    )
    out = None
    for table, lookups in LOOKUP_COLUMNS.items():
        df = tables[table]
        cols = list(lookups)
        mapping = df.sparkSession.createDataFrame(
            list(lookups.items()), "column_name string, list_name string"
        )
        long = (
            df.select(*[F.col(c).cast("int") for c in cols])
            .unpivot([], cols, "column_name", "code")
            .join(mapping, "column_name")
            .join(ids, ["list_name", "code"], "left")
        )
        unmatched = F.col("code").isNotNull() & F.col("_known").isNull()
        part = long.groupBy("column_name", "list_name").agg(
            F.count("code").alias("coded_rows"),
            F.count_if(unmatched).alias("unmatched_rows"),
            F.countDistinct(F.when(unmatched, F.col("code"))).alias("distinct_unmatched"),
        )
        # Columns whose rows are all null still get a row.
        part = mapping.join(part, ["column_name", "list_name"], "left").select(
            F.lit(table).alias("table_name"), "column_name", "list_name",
            *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
              for c in ("coded_rows", "unmatched_rows", "distinct_unmatched")],
        )
        out = part if out is None else out.unionByName(part)
    return out


def duplicate_stored_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Keys held by more than one stored row: copies, and distinct full rows among them."""
    out = None
    for table, key in STORED_KEYS.items():
        df = tables[table].filter(F.col(key).isNotNull())
        copies = df.groupBy(F.col(key).alias("key")).agg(F.count("*").alias("copies")).filter(
            F.col("copies") > 1
        )
        repeated = df.join(copies, F.col(key) == F.col("key"), "left_semi")
        versions = repeated.distinct().groupBy(F.col(key).alias("key")).agg(F.count("*").alias("versions"))
        part = copies.join(versions, "key").select(
            F.lit(table).alias("table_name"), "key", "copies", "versions"
        )
        out = part if out is None else out.unionByName(part)
    return out


def orphan_manufacturer_models(models: DataFrame, companies: DataFrame) -> DataFrame:
    """Models whose manufacturer key matches no stored company, with their row counts."""
    known = companies.select(F.col("company_uuid").alias("manufacturer_uuid")).filter(
        F.col("manufacturer_uuid").isNotNull()
    ).distinct()
    return (
        models.filter(F.col("manufacturer_uuid").isNotNull())
        .join(known, "manufacturer_uuid", "left_anti")
        .groupBy("model_uuid", "manufacturer_uuid")
        .agg(F.count("*").alias("model_rows"))
    )


def late_deliveries(landing_files: DataFrame) -> DataFrame:
    """Deliveries that arrived after a newer delivery of the same table had arrived.

    Deliveries are numbered in their order. Of two numbers, the larger has a 1 at
    the highest binary digit where they differ. So for every digit, among numbers
    that agree above it, those with a 0 count the ones with a 1 that arrived
    earlier: a running sum for each digit, where a join would emit every pair.
    """
    files = landing_only(landing_files)
    tokens = F.split(F.col("delivery"), "_", -1)
    named = files.groupBy("app", "delivery").agg(F.min("modified_at").alias("arrived_at")).filter(
        (F.size(tokens) >= 4) & F.col("arrived_at").isNotNull()
    ).withColumn("table", F.regexp_replace(F.get(tokens, F.lit(1)), "-", ""))
    order = TM.delivery_order_columns(F.get(tokens, F.lit(2)), F.get(tokens, F.lit(3)),
                                      F.get(tokens, F.size(tokens) - 1), F.col("delivery"))
    sizes = named.groupBy("app", "table").agg(F.floor(F.log2(F.count("*"))).cast("int").alias("top_digit"))
    numbered = named.withColumn(
        "number", F.row_number().over(Window.partitionBy("app", "table").orderBy(*order)) - 1
    ).join(sizes, ["app", "table"])
    digits = numbered.select(
        "*", F.unix_micros("arrived_at").alias("arrived"), F.explode(F.sequence(F.lit(0), "top_digit")).alias("digit")
    ).selectExpr("*", "shiftright(number, digit) & 1 AS one", "shiftright(number, digit + 1) AS above")
    earlier = Window.partitionBy("app", "table", "digit", "above").orderBy("arrived").rangeBetween(
        Window.unboundedPreceding, -1)
    newer = F.when(F.col("one") == 0, F.sum("one").over(earlier))
    return digits.withColumn("newer", newer).groupBy("app", "delivery", "arrived_at").agg(
        F.coalesce(F.sum("newer"), F.lit(0)).alias("newer_count")).filter("newer_count > 0")


# Reference SQL (DuckDB) over the input tables, as views under their names.
ORPHAN_MANUFACTURER_MODELS_SQL = """
SELECT model_uuid, manufacturer_uuid, count(*) AS model_rows FROM asset_models m
WHERE manufacturer_uuid IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM companies c WHERE c.company_uuid = m.manufacturer_uuid)
GROUP BY ALL
"""

DUPLICATE_STORED_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, k AS key, copies, versions FROM (
        SELECT {key} AS k, count(*) AS copies FROM {table} WHERE {key} IS NOT NULL GROUP BY 1
        HAVING count(*) > 1) JOIN (
        SELECT {key} AS k, count(*) AS versions FROM (SELECT DISTINCT * FROM {table})
        WHERE {key} IS NOT NULL GROUP BY 1) USING (k)"""
    for table, key in STORED_KEYS.items()
)

LOOKUP_COVERAGE_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{col}' AS column_name, '{lst}' AS list_name,
        count({col}) AS coded_rows,
        count(*) FILTER (WHERE {col} IS NOT NULL AND {col} NOT IN
            (SELECT id FROM code_lists WHERE list_name = '{lst}')) AS unmatched_rows,
        count(DISTINCT {col}) FILTER (WHERE {col} IS NOT NULL AND {col} NOT IN
            (SELECT id FROM code_lists WHERE list_name = '{lst}')) AS distinct_unmatched
        FROM {table}"""
    for table, lookups in LOOKUP_COLUMNS.items() for col, lst in lookups.items()
)
