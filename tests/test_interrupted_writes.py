"""A write that stops loses no stored row, and a new process finds the tables of earlier ones."""

import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

import broadsheet.warehouse as W
from broadsheet.plans import quality as Q
from broadsheet.sources.tables import read_source
from broadsheet.streaming import jobs as S
from conftest import rows_of

SCHEMA = "k long, v string, part string"
ROWS = [(1, "a", "p1"), (2, "b", "p1"), (4, "d", "p2")]
BATCH = [(2, "B", "p1"), (5, "e", "p2")]
MERGED = [(1, "a"), (2, "B"), (4, "d"), (5, "e")]


def pairs(df):
    return sorted(tuple(r) for r in df.select("k", "v").collect())


class Stopped(Exception):
    pass


def stop(*_, **__):
    raise Stopped


def test_streams_in_stored_order_keep_every_late_event(spark, odd_dir):
    """The log is cut into files as it is stored: copies and late events arrive in any order."""
    wh = W.Warehouse.fresh(spark, "test")
    log = read_source(spark, odd_dir, "ad_events").withColumn("n", F.monotonically_increasing_id())
    cuts = log.approxQuantile("n", [0.25, 0.5, 0.75], 0.0)
    part = sum((F.col("n") > c).cast("int") for c in cuts)
    src = f"{wh.root}/src"
    for i in range(4):
        log.filter(part == i).drop("n").coalesce(1).write.mode("append").parquet(src)
        if i == 1:  # the stream stops here and is started again
            S.ad_events_dedup_job(spark, src, log.drop("n").schema, wh, max_files=1)
    got = S.ad_events_dedup_job(spark, src, log.drop("n").schema, wh, max_files=1)
    assert rows_of(got) == rows_of(Q.dedup_ad_events(spark, odd_dir))
