"""Approximate statistics: distinct counts, quantiles and heavy hitters.

Sketch aggregates (DataSketches HLL for distinct counts, Greenwald-Khanna for
quantiles) keep a small state per group and merge partial states before the
shuffle, so no group is ever gathered whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# log2 of the HLL sketch's register count: 2^14 registers give about 0.8%
# relative standard error.
HLL_LG_K = 14
# Types the HLL sketch takes as they are; others are counted by their text.
_HLL_TYPES = ("int", "bigint")
# Quantile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def column_distinct(df: DataFrame) -> DataFrame:
    """Estimated distinct non-null values of every column, one row per column."""
    def sketch_input(name: str, dtype: str):
        col = F.col(f"`{name}`")
        if dtype in ("float", "double"):
            col = col + F.lit(0.0).cast(dtype)  # turns -0.0 into 0.0
        # The sketch skips empty strings, so every text gets a character in front.
        return col if dtype in _HLL_TYPES else F.concat(F.lit("="), col.cast("string"))

    wide = df.agg(*[
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(sketch_input(c, t), HLL_LG_K)), F.lit(0))
        .cast("double").alias(c)
        for c, t in df.dtypes
    ])
    return wide.unpivot([], wide.columns, "column_name", "approx_distinct")


def column_quartiles(df: DataFrame, columns: list[str]) -> DataFrame:
    """Estimated 25th, 50th and 75th percentiles of each column, one row per column."""
    wide = df.agg(*[
        F.percentile_approx(F.col(c), [0.25, 0.5, 0.75], QUANTILE_ACCURACY).alias(c)
        for c in columns
    ])
    long = wide.unpivot([], columns, "column_name", "q")
    return long.select(
        "column_name",
        F.get(F.col("q"), 0).cast("int").alias("p25"),
        F.get(F.col("q"), 1).cast("int").alias("p50"),
        F.get(F.col("q"), 2).cast("int").alias("p75"),
    )


def distinct_per_group(df: DataFrame, groups: list[str], value: str) -> DataFrame:
    """Distinct non-null values per group.

    Counted exactly with a two-phase distinct aggregate (partial per task,
    then per (group, value)); small groups are therefore exact too, and a group
    whose values are all null has zero.
    """
    return df.groupBy(*groups).agg(
        F.countDistinct(value).cast("double").alias("approx_keys")
    )


def heavy_hitters(df: DataFrame, key: str, share: float) -> DataFrame:
    """Keys holding at least ``share`` of all non-null-key rows, with their counts.

    A per-key count with map-side combining; hot keys are reduced before the
    shuffle, and only keys above the threshold survive the filter.
    """
    keyed = df.filter(F.col(key).isNotNull())
    total = keyed.count()
    counts = keyed.groupBy(key).agg(F.count("*").alias("n"))
    return counts.filter(F.col("n") >= F.lit(share * total)).select(
        key, F.col("n").cast("double").alias("approx_lines")
    )
