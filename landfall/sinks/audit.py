"""The gate's stage report as a relational audit table, over JDBC.

One table per application and run, ``<app>_<folder>_<yyyyMMdd_HHmmss>``, is
dropped and recreated with bounded text columns, filled with the app's stage
report rows and read back. Spark's JDBC writer does the work; the database
and its driver jar are the caller's.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column types of the audit table.
AUDIT_COLUMN_TYPES = (
    "DATE VARCHAR(225), STAGE VARCHAR(225), RESULT VARCHAR(225), ERROR_CODE VARCHAR(225), "
    "COMMENTARY VARCHAR(255)"
)


def audit_table_name(app: str, folder: str, run_time: dt.datetime) -> str:
    return f"{app}_{folder}_{run_time.strftime('%Y%m%d_%H%M%S')}"


def write_audit(report: DataFrame, url: str, table: str, properties: dict[str, str]) -> DataFrame:
    """Drop, recreate and fill one audit table; return what the database holds."""
    rows = report.select(
        F.col("report_date").alias("DATE"), F.col("stage").cast("string").alias("STAGE"),
        F.col("result").alias("RESULT"), F.col("error_code").alias("ERROR_CODE"),
        F.col("commentary").alias("COMMENTARY"),
    )
    (rows.write.mode("overwrite").option("createTableColumnTypes", AUDIT_COLUMN_TYPES)
     .jdbc(url, table, properties=properties))
    return report.sparkSession.read.jdbc(url, table, properties=properties)


def write_audits(spark: SparkSession, report: DataFrame, url: str, folder: str,
                 run_time: dt.datetime, properties: dict[str, str]) -> dict[str, DataFrame]:
    """One audit table per application of the stage report."""
    apps = [r["app"] for r in report.select("app").distinct().collect()]
    return {app: write_audit(report.filter(F.col("app") == app), url,
                             audit_table_name(app, folder, run_time), properties)
            for app in sorted(apps)}
