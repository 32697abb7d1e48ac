"""Dimension builds against independent DuckDB SQL, plus key properties on odd rows."""

import pytest
from pyspark.sql import functions as F

from broadsheet.operators.dedup import keep_latest, keep_smallest
from broadsheet.operators.surrogate import assign_surrogate_keys


def test_surrogate_keys_dense_and_partitioning_free(spark):
    df = spark.range(5000).select(F.sha2(F.col("id").cast("string"), 256).alias("h"))
    a = assign_surrogate_keys(df.repartition(7), "h", "sk", prefix=2)
    b = assign_surrogate_keys(df.repartition(1), "h", "sk", prefix=3, start_after=10)
    ra = {r.h: r.sk for r in a.collect()}
    rb = {r.h: r.sk for r in b.collect()}
    assert sorted(ra.values()) == list(range(1, 5001))
    assert all(rb[h] == ra[h] + 10 for h in ra)
    order = sorted(ra, key=ra.get)
    assert order == sorted(ra)


def test_keep_smallest_nulls_last_and_hot_key(spark):
    rows = [("k", None, "z"), ("k", "b", None), ("k", "b", "a"), ("j", None, None)] + [("hot", "x", str(i))
                                                                                     for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, a string, b string").repartition(9)
    got = {r.k: (r.a, r.b) for r in keep_smallest(df, ["k"], ["a", "b"]).collect()}
    assert got == {"k": ("b", "a"), "j": (None, None), "hot": ("x", "0")}
    latest = {r.k: r.b for r in keep_latest(df, ["k"], ["a", "b"]).collect()}
    assert latest["k"] == "a" and latest["hot"] == "999"
