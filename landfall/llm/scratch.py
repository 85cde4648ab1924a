"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from landfall.sinks.store import run_folder


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a table once under ``spark.checkpoint.dir`` and return it read back.

    This cuts the lineage: a lost executor costs a read of the written files,
    not a repetition of the steps before. Every call has a folder of its own.
    """
    folder = run_folder(df.sparkSession, name)
    schema = df.schema
    df.write.mode("errorifexists").parquet(folder)
    return df.sparkSession.read.schema(schema).parquet(folder)
