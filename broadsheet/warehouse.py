"""Where the layered tables live, and how they are named in the session catalog.

A :class:`Warehouse` is a root folder on shared storage plus one catalog database per
layer (bronze, silver, gold). Every table is a Parquet table registered in Spark's
session catalog with an explicit location under the root, so jobs on any executor see
the same files and a restarted job finds what an earlier attempt wrote.

What a table is made of stands in small numbered records under the root, the newest of which
counts. Writing a record is the one step by which new data takes effect: a write that stops
before leaves the table as it was, and a new process finds the tables of earlier ones.
"""

from __future__ import annotations

import json
import uuid
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

#: Folders written by this process, which it may remove again, and the locations it has registered.
_made: set[str] = set()
_registered: dict[tuple[str, str], str] = {}

LAYERS = ("bronze", "silver", "gold", "quarantine", "state")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared scratch folder, as named by ``spark.checkpoint.dir``."""
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return d.rstrip("/")


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


@dataclass(frozen=True)
class Warehouse:
    """Root folder and catalog database names of a bronze/silver/gold warehouse."""

    root: str
    databases: dict[str, str] = field(default_factory=lambda: {layer: layer for layer in LAYERS})

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "warehouse") -> "Warehouse":
        """A new, empty warehouse under the shared folder, with run-unique database names."""
        tag = uuid.uuid4().hex[:10]
        root = f"{shared_dir(spark)}/{label}-{tag}"
        wh = cls(root, {layer: f"{layer}_{tag}" for layer in LAYERS})
        wh.ensure(spark)
        return wh

    def database(self, layer: str) -> str:
        return self.databases[layer]

    def path(self, layer: str, table: str | None = None) -> str:
        base = f"{self.root}/{layer}"
        return base if table is None else f"{base}/{table}"

    def name(self, layer: str, table: str) -> str:
        """Quoted two-part catalog name of a table."""
        return f"{_quote(self.database(layer))}.{_quote(table)}"

    def ensure(self, spark: SparkSession, layers: tuple[str, ...] = LAYERS) -> None:
        for layer in layers:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(self.database(layer))} "
                      f"LOCATION '{self.path(layer)}'")

    def exists(self, spark: SparkSession, layer: str, table: str) -> bool:
        return self.record(spark, layer, table) is not None

    def record(self, spark: SparkSession, layer: str, table: str) -> dict | None:
        """The newest complete record of a table: number, location, schema, partition columns, pending swap."""
        jvm, fs, folder = _files(spark, f"{self.root}/_tables/{layer}/{table}")
        if not fs.exists(folder):
            return None
        for name in sorted((st.getPath().getName() for st in fs.listStatus(folder)), reverse=True):
            stream = fs.open(jvm.org.apache.hadoop.fs.Path(folder, name))
            try:
                found = json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
                return found | {"number": int(name.split(".")[0])}
            except ValueError:  # cut off while it was written
                continue
            finally:
                stream.close()
        return None

    def commit(self, spark: SparkSession, layer: str, table: str, location: str, schema: StructType,
               partition_by: tuple[str, ...] = (), pending: str | None = None) -> None:
        """Make the files at ``location`` the table.

        ``pending`` names a folder of finished partitions that are to replace the table's own;
        until a later record clears it, whoever opens the table carries the swap through.
        """
        old = self.record(spark, layer, table)
        number = old["number"] + 1 if old else 0
        text = json.dumps({"location": location, "schema": schema.jsonValue(), "partition_by": list(partition_by), "pending": pending})
        _, fs, path = _files(spark, f"{self.root}/_tables/{layer}/{table}/{number:09d}.json")
        out = fs.create(path, False)
        out.write(bytearray(text, "utf-8"))
        out.close()

    def table(self, spark: SparkSession, layer: str, table: str) -> DataFrame:
        """Read a table as its newest record has it, whichever process wrote it."""
        name, found = self.name(layer, table), self.record(spark, layer, table)
        if found is None:
            raise LookupError(f"no table {table} in {self.path(layer)}")
        schema, parts = StructType.fromJson(found["schema"]), found["partition_by"]
        key = (spark.sparkContext.applicationId, name)
        if _registered.get(key) != found["location"] or not spark.catalog.tableExists(name):
            self.ensure(spark, (layer,))
            columns = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
            by = f" PARTITIONED BY ({', '.join(map(_quote, parts))})" if parts else ""
            spark.sql(f"DROP TABLE IF EXISTS {name}")
            spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet{by} LOCATION '{found['location']}'")
            if parts:
                spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
            _registered[key] = found["location"]
        if found["pending"]:
            staged = spark.read.schema(spark.table(name).schema).parquet(found["pending"])
            overwrite_partitions(staged.select(*spark.table(name).columns), name)
            self.commit(spark, layer, table, found["location"], schema, tuple(parts))
            self.discard(spark, found["pending"])
        spark.catalog.refreshTable(name)
        if not parts:
            return spark.table(name)
        # Through the catalog, Spark lists up to 10,000 partition folders in a task each.
        stored = spark.table(name)
        with setting(spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", max(32, spark.sparkContext.defaultParallelism)):
            return spark.read.schema(stored.schema).parquet(found["location"]).select(*stored.columns)

    def new_version(self, layer: str, table: str) -> str:
        """A new folder name for a table's whole data."""
        return _own(f"{self.path(layer, table)}/{uuid.uuid4().hex[:12]}")

    def scratch(self, purpose: str) -> str:
        """A new folder name under the root for one step's staging files."""
        return _own(f"{self.root}/_staging/{purpose}-{uuid.uuid4().hex[:12]}")

    def discard(self, spark: SparkSession, folder: str) -> None:
        """Remove a staging folder or an old version, if this process made it."""
        if folder in _made:
            _, fs, path = _files(spark, folder)
            fs.delete(path, True)
            _made.discard(folder)


def _own(folder: str) -> str:
    _made.add(folder)
    return folder


def _files(spark: SparkSession, path: str):
    """The JVM, the file system of ``path``, and ``path`` as its object."""
    jvm = spark.sparkContext._jvm
    found = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


@contextmanager
def setting(spark: SparkSession, key: str, value):
    """A session setting that holds for one step."""
    old = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, old)


def overwrite_partitions(df: DataFrame, table_name: str) -> None:
    """Replace only the partitions present in ``df`` (dynamic partition overwrite)."""
    with setting(df.sparkSession, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        df.write.insertInto(table_name, overwrite=True)
