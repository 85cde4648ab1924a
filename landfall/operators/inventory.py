"""Counting stored machines by where they stand and who made them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def smallest_rows(table: DataFrame, key: str) -> DataFrame:
    """One row per non-null key: the smallest, column by column in table order, nulls last.

    Rows are shuffled once, as they are, and stay partitioned by the key, so a join on it moves none again.
    """
    own = Window.partitionBy(key).orderBy(*(F.col(c).asc_nulls_last() for c in table.columns))
    return table.filter(F.col(key).isNotNull()).repartition(F.col(key)).withColumn(
        "_place", F.row_number().over(own)).where("_place = 1").drop("_place")


def equipment_inventory(equipment: DataFrame, models: DataFrame, companies: DataFrame,
                        locations: DataFrame) -> DataFrame:
    """Machines, processor cores and memory per country and manufacturer (level 2), with subtotals.

    Level 1 has a row per country, level 0 one row for all machines, also if there
    are none. A null country or manufacturer is a group like any other: ``level``
    tells it from a subtotal. Where a stored table repeats a key, its smallest
    row counts.
    """
    machines = smallest_rows(equipment, "own_resource_uuid")
    places = smallest_rows(locations, "location_uuid").select("location_uuid", "country")
    makers = smallest_rows(models, "model_uuid").select("model_uuid", "manufacturer_uuid")
    names = smallest_rows(companies, "company_uuid").select(
        F.col("company_uuid").alias("manufacturer_uuid"), F.col("company_name").alias("manufacturer_name"))
    number = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    placed = machines.join(places, "location_uuid", "left").join(makers, "model_uuid", "left")
    detail = placed.groupBy("country", "manufacturer_uuid").agg(
        F.count("*").alias("machines"),
        F.sum(number(F.col("z_nb_cpu").cast("bigint") * F.col("z_nb_core_cpu"))).alias("cores"),
        F.sum(number(F.col("z_memoire"))).alias("memory"))
    sums = [number(F.sum(c)).alias(c) for c in ("machines", "cores", "memory")]
    grouped = detail.rollup("country", "manufacturer_uuid").agg(F.grouping_id().alias("_without"), *sums).select(
        F.when(F.col("_without") == 0, 2).when(F.col("_without") == 1, 1).otherwise(0).alias("level"),
        "country", "manufacturer_uuid", "machines", "cores", "memory").filter("level > 0")
    everything = detail.agg(*sums).select(
        F.lit(0).alias("level"), F.lit(None).cast("int").alias("country"),
        F.lit(None).cast("string").alias("manufacturer_uuid"), "machines", "cores", "memory")
    return grouped.unionByName(everything).join(names, "manufacturer_uuid", "left").select(
        "level", "country", "manufacturer_uuid", "manufacturer_name", "machines", "cores", "memory")


# Reference SQL (DuckDB) over the input tables, as views under their names.
def _smallest_sql(table: str, key: str) -> str:
    # Ordering by the row as a whole compares column by column, nulls last.
    return f"""(SELECT * FROM {table} t WHERE {key} IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY t) = 1)"""


EQUIPMENT_INVENTORY_SQL = f"""
WITH machines AS (
    SELECT l.country, m.manufacturer_uuid, coalesce(CAST(e.z_nb_cpu AS BIGINT) * e.z_nb_core_cpu, 0) AS cores,
           coalesce(e.z_memoire, 0) AS memory
    FROM {_smallest_sql("equipment", "own_resource_uuid")} e
    LEFT JOIN {_smallest_sql("locations", "location_uuid")} l USING (location_uuid)
    LEFT JOIN {_smallest_sql("asset_models", "model_uuid")} m ON m.model_uuid = e.model_uuid
),
levels AS (
    SELECT 2 AS level, country, manufacturer_uuid, count(*) AS machines, sum(cores) AS cores, sum(memory) AS memory
    FROM machines GROUP BY country, manufacturer_uuid
    UNION ALL SELECT 1, country, NULL, count(*), sum(cores), sum(memory) FROM machines GROUP BY country
    UNION ALL SELECT 0, NULL, NULL, count(*), coalesce(sum(cores), 0), coalesce(sum(memory), 0) FROM machines
)
SELECT v.level, v.country, v.manufacturer_uuid, c.company_name AS manufacturer_name, v.machines,
       CAST(v.cores AS BIGINT) AS cores, CAST(v.memory AS BIGINT) AS memory
FROM levels v LEFT JOIN {_smallest_sql("companies", "company_uuid")} c ON c.company_uuid = v.manufacturer_uuid
"""
