"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from broadsheet.warehouse import shared_dir


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder name under the shared folder of ``spark.checkpoint.dir``."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """The table written to the shared folder and read back.

    It is computed once however often it is used, and what was written outlives any
    executor. The files stay until the shared folder is cleaned.
    """
    path = new_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_in_buckets(df: DataFrame, purpose: str, key: str, buckets: int) -> DataFrame:
    """Like :func:`stored`, dealt out by ``key``: later groupings and joins by it read the files without a shuffle."""
    spark = df.sparkSession
    path = new_folder(spark, purpose)
    name = path.rsplit("/", 1)[1].replace("-", "_")
    df.write.bucketBy(buckets, key).option("path", path).option("compression", "zstd").saveAsTable(name)
    return spark.table(name)
