"""Key encoding, keyed draws and exact KPI rounding on hand-written rows."""

import hashlib

import pytest
from pyspark.sql import functions as F

from broadsheet.functions.keys import draw_flag, draw_floor, draw_round, hash_key, keyed_draw
from broadsheet.functions.kpis import add_kpis, ctr, ratio_half_up
from broadsheet.functions.text import fold
from broadsheet.functions.timecols import utc_date, utc_hour


def py_hash(*parts):
    enc = "".join("-" if p is None else f"{len(str(p))}:{p}" for p in parts)
    return hashlib.sha256(enc.encode("utf-8")).hexdigest()


def test_hash_key_is_length_prefixed_and_null_safe(spark):
    rows = [("1", "23"), ("12", "3"), (None, "a"), ("a", None), ("é字", "😀")]
    df = spark.createDataFrame(rows, "a string, b string").select(hash_key("a", "b").alias("h"))
    got = [r.h for r in df.collect()]
    assert got == [py_hash(*r) for r in rows]
    assert len(set(got)) == len(rows)


def test_keyed_draw_matches_md5_prefix(spark):
    df = spark.createDataFrame([("k1",), ("k2",)], "k string").select(keyed_draw("impression", "k").alias("h"))
    for r, k in zip(df.collect(), ["k1", "k2"]):
        assert r.h == int(hashlib.md5(f"42|impression|{k}".encode()).hexdigest()[:8], 16)


def test_draw_rounding_is_exact_in_integers(spark):
    hs = [0, 1, 2**31, 2**32 - 1, 123456789]
    df = spark.createDataFrame([(h,) for h in hs], "h long").select(
        draw_floor(F.col("h"), 300).alias("f"), draw_round(F.col("h"), 1000).alias("r"),
        draw_flag(F.col("h"), 7, 10).alias("c"))
    for (f, r, c), h in zip([tuple(x) for x in df.collect()], hs):
        assert f == (h * 300) // 2**32
        assert r == (h * 1000 + 2**31) // 2**32
        assert c == (1 if 10 * h > 7 * 2**32 else 0)


# Hand-worked KPI rows: impression, clicks, cost, revenue -> ctr, cpc, rpm.
KPI_CASES = [
    (1000, 50, 25.00, 40.00, 0.05, 0.5, 40.0),
    (0, 5, 10.00, 3.00, 0.0, 2.0, 0.0),
    (10, 0, 10.00, 3.00, 0.0, 0.0, 300.0),
    (None, None, 1.00, 1.00, 0.0, 0.0, 0.0),
    (10, None, 1.00, None, None, 0.0, None),
    (-1, -1, 1.00, 1.00, 0.0, 0.0, 0.0),
    (100, 400, 2.00, 1.00, 4.0, 0.01, 10.0),
    (800, 57, 57.00, 8.00, 0.0713, 1.0, 10.0),
]


def test_kpi_edge_rows(spark):
    df = spark.createDataFrame([c[:4] for c in KPI_CASES],
                               "impression long, clicks long, cost double, revenue double")
    got = [tuple(r) for r in add_kpis(df).select("calc_ctr", "calc_cpc", "calc_rpm").collect()]
    assert got == [c[4:] for c in KPI_CASES]


def test_ratio_half_up_ties_and_signs(spark):
    df = spark.createDataFrame([(1, 8), (-1, 8), (3, 8), (5, 0), (None, 3)], "n long, d long")
    got = [r[0] for r in df.select(ratio_half_up("n", "d", 2)).collect()]
    assert got == [0.13, -0.13, 0.38, 0.0, None]
    assert spark.range(1).select(ctr(F.lit(57), F.lit(800))).first()[0] == 0.0713


def test_fold_and_utc_calendar(spark):
    df = spark.createDataFrame([(" Lisba  ", "2026-01-01 23:59:59"), ("", "2026-01-02 00:00:00"),
                                (None, "2026-01-01 10:30:00")], "s string, t string")
    df = df.withColumn("t", F.to_timestamp("t"))
    got = df.select(fold("s").alias("f"), utc_date("t").alias("d"), utc_hour("t").alias("h")).collect()
    assert [r.f for r in got] == ["lisba", None, None]
    assert [str(r.d) for r in got] == ["2026-01-01", "2026-01-02", "2026-01-01"]
    assert str(got[2].h) == "2026-01-01 10:00:00"


@pytest.mark.parametrize("tz", ["America/Los_Angeles", "Asia/Kolkata"])
def test_utc_date_ignores_session_zone(spark, tz):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", tz)
    try:
        d = spark.sql("SELECT TIMESTAMP'2026-01-01 23:30:00 UTC' AS t").select(utc_date("t")).first()[0]
        assert str(d) == "2026-01-01"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_revenue_per_thousand_of_large_sums(spark):
    from broadsheet.functions.kpis import rpm_from_micros
    df = spark.createDataFrame([(10**15, 7), (10**18, 3), (-10**15, 7)], "r long, n long")
    got = [r[0] for r in df.select(rpm_from_micros("r", "n")).collect()]
    assert got == [142857142857.14, 333333333333333.33, -142857142857.14]
