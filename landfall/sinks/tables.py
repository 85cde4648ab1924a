"""Table sinks and sources: Parquet, ORC and ';'-separated text.

Tables are written by Spark's own writers and read back with a declared
schema, so nothing is inferred from the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.text import NULL_TOKEN, SEP


class UnsafeValueError(ValueError):
    """A value holds the separator or a line break and cannot be written as text."""


def read_with_schema(spark: SparkSession, path: str, fmt: str, schema: str) -> DataFrame:
    """Read a Parquet or ORC folder with a declared schema."""
    return spark.read.schema(schema).format(fmt).load(path)


def write_files(df: DataFrame, path: str, fmt: str) -> None:
    """Write a table as Parquet or ORC files into a new folder."""
    df.write.mode("errorifexists").format(fmt).save(path)


def delimited_lines(df: DataFrame) -> DataFrame:
    """Each row as one ';'-separated line: nulls as the null marker, numbers in decimal."""
    fields = [F.coalesce(F.col(f"`{c}`").cast("string"), F.lit(NULL_TOKEN)) for c in df.columns]
    return df.select(F.concat_ws(SEP, *fields).alias("value"))


def unsafe_values(df: DataFrame) -> int:
    """Number of values holding the separator, a carriage return or a line feed."""
    strings = [c for c, t in df.dtypes if t == "string"]
    if not strings:
        return 0
    bad = F.lit(0)
    for c in strings:
        bad = bad + F.when(F.col(f"`{c}`").rlike("[;\\r\\n]"), 1).otherwise(0)
    return df.agg(F.sum(bad).alias("n")).collect()[0]["n"] or 0


def write_delimited(df: DataFrame, path: str) -> None:
    """Write rows as headerless ';'-separated text, one line per row.

    Refuses, writing nothing, when any value holds ';' or a line break: such
    a value could not be read back as the same fields. The folder must be new:
    a table is replaced by writing a new folder, never by deleting the old one.
    """
    bad = unsafe_values(df)
    if bad:
        raise UnsafeValueError(f"{bad} values hold ';' or a line break; nothing written")
    delimited_lines(df).write.mode("errorifexists").text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a text folder."""
    return spark.read.text(path).withColumnRenamed("value", "line")
