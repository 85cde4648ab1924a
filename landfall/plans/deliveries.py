"""The lake's inputs and the ordered list of deliveries a load will apply.

The driver holds only metadata here: one entry per delivery with its table,
its key and its descriptor's columns. Table rows stay on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions import time as TM
from landfall.operators import gate as G
from landfall.operators.merge import FieldSpec
from landfall.sources import datalines as DL
from landfall.sources import descriptors as D
from landfall.sources import landing as L
from landfall.sources import tables as TB


class Lake:
    """The input tables under one lake root, with the gate's verdicts."""

    def __init__(self, spark: SparkSession, root: str, landing_files: DataFrame | None = None):
        self.spark = spark
        self.root = root
        self._tables: dict[str, DataFrame] = {}
        if landing_files is not None:
            self.__dict__["landing_files"] = landing_files

    def table(self, name: str) -> DataFrame:
        """An input table; its files are listed once, however often it is asked for."""
        if name not in self._tables:
            self._tables[name] = TB.read_table(self.spark, self.root, name)
        return self._tables[name]

    @cached_property
    def landing_files(self) -> DataFrame:
        return self.table(TB.LANDING_FILES)

    @cached_property
    def file_lines(self) -> DataFrame:
        return self.table(TB.FILE_LINES)

    @cached_property
    def registry_lines(self) -> DataFrame:
        return self.table(TB.REGISTRY_LINES)

    @cached_property
    def gate(self) -> DataFrame:
        """Gate verdict of every landing file; one row per listed file, kept in memory
        because most jobs start from it (recomputed from its inputs if lost)."""
        return G.gate_files(self.landing_files, self.file_lines, self.registry_lines, self.descriptors).cache()

    @cached_property
    def descriptors(self) -> DataFrame:
        """Every descriptor's columns (listing-sized metadata), kept in memory."""
        return D.descriptor_scan(self.landing_files, self.file_lines).cache()

    def release(self) -> None:
        """Free the tables kept in memory."""
        for name in ("gate", "descriptors"):
            if name in self.__dict__:
                self.__dict__.pop(name).unpersist()

    @cached_property
    def good(self) -> DataFrame:
        return G.good_deliveries(self.gate)

    def good_of(self, app: str, table: str) -> DataFrame:
        """Good deliveries of one application whose descriptor names the table token."""
        ids = self.descriptor_identity().filter(
            (F.col("app") == F.lit(app)) & (F.col("table_name") == F.lit(table))
        ).select("app", "delivery")
        return self.good.join(ids, ["app", "delivery"], "left_semi")

    def descriptor_identity(self) -> DataFrame:
        """Identity tokens of each delivery's descriptor name (hyphens removed)."""
        des = DL.delivery_descriptor(self.landing_files)
        stem = F.regexp_replace(F.regexp_replace(F.col("des_name"), "\\.[^.]*\\z", ""), "-", "")
        return des.select("app", "delivery", "des_file_id", "des_name", *L.identity_tokens(stem))


@dataclass
class Delivery:
    """One delivery to apply, in order."""

    seq: int
    app: str
    delivery: str
    table_name: str | None
    date_token: str | None
    hour_token: str | None
    version_token: str | None
    des_count: int
    columns: list[FieldSpec] = field(default_factory=list)
    data_files: list[int] = field(default_factory=list)
    key_column: str | None = None

    @property
    def schema_text(self) -> str:
        return ", ".join(f"{c.name} {c.lake_type if c.lake_type is not None else 'NULL'}"
                         for c in self.columns)

    @property
    def report_folder(self) -> str:
        """``<date>_<hour>_<version>`` of the report folder."""
        return f"{self.date_token}_{self.hour_token}_{self.version_token}"


def _last(value):
    """Sort key that puts missing values after all others."""
    return (value is None, value if value is not None else 0)


def plan(lake: Lake, deliveries: DataFrame) -> list[Delivery]:
    """Deliveries in load order, with their descriptor metadata, on the driver.

    Order is per (app, table): parsed date token, numeric hour, numeric
    version, then the delivery name.
    """
    files = L.landing_only(lake.landing_files).join(
        deliveries.select("app", "delivery"), ["app", "delivery"], "left_semi"
    )
    of_kind = lambda extension, column: F.when(F.col("extension") == F.lit(extension), F.col(column))
    listed = files.groupBy("app", "delivery").agg(
        F.size(F.collect_set(of_kind("des", "path"))).alias("des_count"),
        F.array_sort(F.collect_set(of_kind("dat", "file_id"))).alias("data_files"),
    )
    ident = lake.descriptor_identity().join(deliveries.select("app", "delivery"), ["app", "delivery"])
    rows = (
        deliveries.select("app", "delivery").distinct()
        .join(listed, ["app", "delivery"], "left")
        .join(ident, ["app", "delivery"], "left")
    )
    cols = DL.delivery_columns(lake.landing_files, lake.file_lines, deliveries,
                               scan=lake.descriptors).groupBy(
        "app", "delivery"
    ).agg(F.array_sort(F.collect_list(F.struct("ordinal", "column_name", "lake_type"))).alias("cols"))
    meta = rows.join(cols, ["app", "delivery"], "left").select(
        "app", "delivery", "table_name", "delivery_date", "delivery_hour", "delivery_version",
        F.coalesce(F.col("des_count"), F.lit(0)).alias("des_count"), "data_files",
        TM.date_token(F.col("delivery_date")).alias("_d"),
        TM.number_token(F.col("delivery_hour")).alias("_h"),
        TM.number_token(F.col("delivery_version")).alias("_v"),
        "cols",
    ).collect()
    meta = sorted(meta, key=lambda m: (
        m["app"], _last(m["table_name"]), _last(m["_d"]), _last(m["_h"]), _last(m["_v"]),
        m["delivery"],
    ))

    out = []
    for seq, r in enumerate(meta, start=1):
        specs = [FieldSpec(c["column_name"], c["lake_type"]) for c in (r["cols"] or [])]
        key = next((c.name for c in specs
                    if "name" in c.name.lower() or "id" in c.name.lower()), None)
        out.append(Delivery(
            seq=seq, app=r["app"], delivery=r["delivery"], table_name=r["table_name"],
            date_token=r["delivery_date"], hour_token=r["delivery_hour"],
            version_token=r["delivery_version"], des_count=r["des_count"],
            columns=specs, data_files=r["data_files"] or [], key_column=key,
        ))
    return out
