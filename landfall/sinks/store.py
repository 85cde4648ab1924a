"""Where jobs write: a run folder under the cluster's shared checkpoint folder.

Current tables are immutable Parquet versions. Replacing a table writes a new
version folder and then repoints a catalog view at it, so readers see the old
or the new table and never a half-written one; a version only counts once
Spark has written its ``_SUCCESS`` marker.
"""

from __future__ import annotations

import json
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
#: The database of folders that other tables' queries read.
SOURCES = "landfall_sources"
#: Views defined at the same time.
PARALLEL_VIEWS = 8


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder, from ``spark.checkpoint.dir``.

    Falls back to the context's checkpoint directory when the setting is absent.
    """
    folder = spark.conf.get(CHECKPOINT_CONF, None)
    if not folder:
        folder = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not folder:
        option = spark.sparkContext._jsc.sc().getCheckpointDir()
        folder = option.get() if option.isDefined() else None
    if not folder:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach"
        )
    return str(folder).rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    return f"{shared_folder(spark)}/landfall/{name}-{uuid.uuid4().hex[:12]}"


class FileSystem:
    """Small driver-side file operations through Hadoop's file system API.

    Used for markers and tiny text artefacts; table data is always written by
    Spark's own writers on the executors.
    """

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        # Found once: each part of a Java class's name costs a call to the JVM.
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _fs(self, path: str):
        return self._path(path).getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        return bool(self._fs(path).exists(self._path(path)))

    def size(self, path: str) -> int:
        """Total bytes of the files under a path."""
        return int(self._fs(path).getContentSummary(self._path(path)).getLength())

    def is_dir(self, path: str) -> bool:
        return bool(self._fs(path).getFileStatus(self._path(path)).isDirectory())

    def replace_text(self, path: str, text: str) -> None:
        """Write a small file, in place of one that an earlier attempt may have left."""
        out = self._fs(path).create(self._path(path), True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small file atomically: write a hidden temporary, then rename."""
        target = self._path(path)
        fs = self._fs(path)
        fs.mkdirs(target.getParent())
        tmp = self._path(f"{target.getParent().toString()}/._tmp_{uuid.uuid4().hex}")
        out = fs.create(tmp, True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        if not fs.rename(tmp, target):
            fs.delete(tmp, False)
            raise FileExistsError(path)

    def read_text(self, path: str) -> str:
        fs = self._fs(path)
        stream = fs.open(self._path(path))
        try:
            reader = self._jvm.java.io.BufferedReader(
                self._jvm.java.io.InputStreamReader(stream, "UTF-8")
            )
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def list_names(self, folder: str) -> list[str]:
        if not self.exists(folder):
            return []
        return sorted(s.getPath().getName() for s in self._fs(folder).listStatus(self._path(folder)))


class TableStore:
    """Versioned tables under one folder, published as catalog views ``<db>.<table>``.

    What each name stands for is also kept in the folder, so tables outlive the
    session's catalog: ``attach`` gives them back their names in a new session.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.fs = FileSystem(spark)
        self._databases: set[str] = set()

    def version_path(self, db: str, table: str, version: int) -> str:
        """A new folder for a version; each attempt gets its own, nothing is overwritten."""
        return (f"{self.folder}/tables/{db.lower()}/{table.lower()}/"
                f"v{version:06d}-{uuid.uuid4().hex[:8]}")

    def write(self, df: DataFrame, db: str, table: str, version: int, fmt: str = "parquet") -> str:
        """Write one immutable version of a table; returns its folder."""
        path = self.version_path(db, table, version)
        df.write.mode("errorifexists").format(fmt).save(path)
        return path

    def read(self, path: str) -> DataFrame:
        return self.spark.read.parquet(path)

    def publish(self, db: str, table: str, path: str, columns: list[str],
                fmt: str = "parquet") -> None:
        """Create the database if absent and point ``db.table`` at a written version.

        Repointing a view is a single catalog update, so readers see the old
        version or the new one, never a mix.
        """
        cols = ", ".join(f"`{c}`" for c in columns)
        self.define(db, table, f"SELECT {cols} FROM {fmt}.`{path}`")

    @staticmethod
    def new_name() -> str:
        """A name that no other attempt uses."""
        return uuid.uuid4().hex[:8]

    def define(self, db: str, table: str, query: str) -> None:
        """Let ``db.table`` stand for a query over files of this folder, here and in later sessions."""
        self._view(db, table, query)
        known = self.fs.list_names(f"{self.folder}/names/{db.lower()}/{table.lower()}")
        number = 1 + max((int(n[:8]) for n in known if n[:1] != "."), default=0)
        self.record(f"names/{db.lower()}/{table.lower()}/{number:08d}.json", {"query": query})

    def _view(self, db: str, table: str, query: str) -> None:
        self.ensure_database(db)
        self.spark.sql(f"CREATE OR REPLACE VIEW `{db.lower()}`.`{table.lower()}` AS {query}")

    def define_all(self, views: dict[tuple[str, str], str]) -> None:
        """Let many names (db, table) stand for queries, as ``define`` does for one, with a single record."""
        with ThreadPoolExecutor(PARALLEL_VIEWS) as pool:
            list(pool.map(lambda view: self._view(*view[0], view[1]), views.items()))
        known = self.fs.list_names(f"{self.folder}/views")
        number = 1 + max((int(n[:8]) for n in known if n[:1] != "."), default=0)
        self.record(f"views/{number:08d}-{self.new_name()}.json",
                    {"views": [[db, table, query] for (db, table), query in views.items()]})

    def source(self, path: str, columns: str, partition: str) -> str:
        """Name a partitioned Parquet folder of this store, so that queries over it need not look at its files.

        Returns the table's name, for queries that are given to ``define_all``.
        """
        name = path.rsplit("/", 1)[-1].replace("-", "_")
        self._source(name, path, columns, partition)
        if not self.fs.exists(f"{self.folder}/sources/{name}.json"):
            self.record(f"sources/{name}.json", {"name": name, "path": path, "columns": columns, "partition": partition})
        return f"`{SOURCES}`.`{name}`"

    def _source(self, name: str, path: str, columns: str, partition: str) -> None:
        self.ensure_database(SOURCES)
        if not self.spark.catalog.tableExists(f"`{SOURCES}`.`{name}`"):
            self.spark.sql(f"CREATE TABLE `{SOURCES}`.`{name}` ({columns}) USING parquet "
                           f"PARTITIONED BY ({partition}) LOCATION '{path}'")
            self.spark.sql(f"ALTER TABLE `{SOURCES}`.`{name}` RECOVER PARTITIONS")

    def attach(self) -> list[str]:
        """Give all tables of the folder their names in this session's catalog; returns the names."""
        for source in self.records("sources"):
            self._source(**source)
        found = []
        for db in self.fs.list_names(f"{self.folder}/names"):
            for table in self.fs.list_names(f"{self.folder}/names/{db}"):
                last = max(n for n in self.fs.list_names(f"{self.folder}/names/{db}/{table}") if n[:1] != ".")
                query = json.loads(self.fs.read_text(f"{self.folder}/names/{db}/{table}/{last}"))["query"]
                self._view(db, table, query)
                found.append(f"{db}.{table}")
        views = {(db, table): query for record in self.records("views") for db, table, query in record["views"]}
        for (db, table), query in views.items():
            self._view(db, table, query)
        return list(dict.fromkeys([*found, *(f"{db.lower()}.{table.lower()}" for db, table in views)]))

    def ensure_database(self, db: str) -> None:
        """Create the application's database if it does not exist yet."""
        if db.lower() not in self._databases:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db.lower()}`")
            self._databases.add(db.lower())

    def replace(self, df: DataFrame, db: str, table: str, fmt: str = "parquet") -> DataFrame:
        """Replace ``db.table`` whole with a query result and return the new table."""
        versions = self.fs.list_names(f"{self.folder}/tables/{db.lower()}/{table.lower()}")
        next_version = 1 + max((int(v[1:7]) for v in versions if v.startswith("v")), default=0)
        path = self.write(df, db, table, next_version, fmt)
        self.publish(db, table, path, df.columns, fmt)
        return self.spark.table(f"`{db.lower()}`.`{table.lower()}`")

    def record(self, name: str, payload: dict) -> None:
        """Durably record a small JSON document (for example a committed load)."""
        self.record_all(name, [payload])

    def record_all(self, name: str, payloads: list[dict]) -> None:
        """Record several documents in one file, a line each: all of them or none."""
        self.fs.write_text(f"{self.folder}/{name}", "\n".join(json.dumps(p, sort_keys=True) for p in payloads))

    def read_records(self, name: str) -> list[dict]:
        """The documents of one file."""
        return [json.loads(line) for line in self.fs.read_text(f"{self.folder}/{name}").split("\n")]

    def records(self, folder: str) -> list[dict]:
        names = [n for n in self.fs.list_names(f"{self.folder}/{folder}") if not n.startswith(".")]
        return [r for n in names for r in self.read_records(f"{folder}/{n}")]
