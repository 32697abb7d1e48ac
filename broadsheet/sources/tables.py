"""Reading the raw extracts and logs, and writing catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.warehouse import Warehouse


def read_source(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def overwrite_table(df: DataFrame, wh: Warehouse, layer: str, table: str,
                    partition_by: tuple[str, ...] = (), rebalance: bool = True) -> DataFrame:
    """Create or replace a Parquet table and return it read back.

    The data goes to a new folder, which becomes the table once it is complete; a write that
    stops leaves the earlier table as it was.
    """
    spark = df.sparkSession
    if partition_by and rebalance:
        # Group rows by partition value before writing so each partition gets few files;
        # adaptive execution splits a partition value that holds too many rows.
        df = df.hint("rebalance", *partition_by)
    old, location = wh.record(spark, layer, table), wh.new_version(layer, table)
    df.write.partitionBy(*partition_by).parquet(location)
    wh.commit(spark, layer, table, location, df.schema, tuple(partition_by))
    if old:
        wh.discard(spark, old["location"])
    return wh.table(spark, layer, table)


def append_rows(df: DataFrame, wh: Warehouse, layer: str, table: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Add rows to a table, which is created when missing."""
    if not wh.exists(df.sparkSession, layer, table):
        return overwrite_table(df, wh, layer, table, partition_by)
    target = wh.table(df.sparkSession, layer, table)
    df.select(*target.columns).write.insertInto(wh.name(layer, table))
    return wh.table(df.sparkSession, layer, table)


def catalog_table(spark: SparkSession, catalog: str | None, schema: str, table: str) -> DataFrame:
    """Read a table by its (optionally three-part) name, quoting each part."""
    parts = [p for p in (catalog, schema, table) if p]
    return spark.table(".".join("`" + p.strip("`").replace("`", "``") + "`" for p in parts))


VALUE_SUFFIX = "__value"


def keep_partition_values(df: DataFrame, partition_by: tuple[str, ...]) -> DataFrame:
    """Add an exact copy of each partition column to the data files.

    Partition directories cannot tell NULL from '' (both become the default
    partition), so the exact value is kept in a data column beside it.
    """
    return df.withColumns({f"{c}{VALUE_SUFFIX}": F.col(c) for c in partition_by})


def exact_partition_values(table: DataFrame, columns: list[str], partition_by: tuple[str, ...]) -> DataFrame:
    """A table written with :func:`keep_partition_values`, with its exact values in ``columns`` order."""
    return table.select(*[F.col(f"{c}{VALUE_SUFFIX}").alias(c) if c in partition_by else F.col(c)
                          for c in columns])
