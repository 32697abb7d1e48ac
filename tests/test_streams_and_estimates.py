"""Streaming jobs equal their batch definitions over several micro-batches and a restart;
sketch estimates stay within their error bounds; the propensity model beats chance."""

import os
from collections import Counter

from pyspark.sql import functions as F

from broadsheet.operators.dimensions import DIM_ADS, DIM_ARTICLES, build_dimension
from broadsheet.plans import changes as C
from broadsheet.plans import estimates as E
from broadsheet.plans import propensity as P
from broadsheet.plans import quality as Q
from broadsheet.plans import reading as R
from broadsheet.sources.tables import read_source
from broadsheet.streaming import jobs as S
from broadsheet.warehouse import Warehouse
from conftest import rows_of


def split_log(spark, tables_dir, name, folder, parts=5):
    """The log as ``parts`` files landing one after another in arrival order."""
    import time
    df = read_source(spark, tables_dir, name)
    staged = folder + "_staged"
    df.repartitionByRange(parts, "ingested_at").write.mode("overwrite").parquet(staged)
    names = sorted(n for n in os.listdir(staged.removeprefix("file:")) if n.startswith("part-"))
    os.makedirs(folder.removeprefix("file:"), exist_ok=True)
    for i, n in enumerate(names):
        time.sleep(0.05)
        with open(os.path.join(staged.removeprefix("file:"), n), "rb") as src, \
                open(os.path.join(folder.removeprefix("file:"), f"{i:04d}.parquet"), "wb") as dst:
            dst.write(src.read())
    return df


def test_stream_dedup_over_batches_and_restart(spark, small_dir):
    wh = Warehouse.fresh(spark, "test")
    src = f"{wh.root}/src"
    log = split_log(spark, small_dir, "ad_events", src)
    S.ad_events_dedup_job(spark, src, log.schema, wh, max_files=2)
    out = S.ad_events_dedup_job(spark, src, log.schema, wh, max_files=2)  # restart: nothing repeated
    assert rows_of(out) == rows_of(Q.dedup_ad_events(spark, small_dir))


def test_stream_hourly_kpis_equal_batch(spark, odd_dir):
    wh = Warehouse.fresh(spark, "test")
    src = f"{wh.root}/src"
    log = split_log(spark, odd_dir, "ad_events", src, parts=4)
    got = rows_of(S.ad_hourly_kpis_job(spark, src, log.schema, wh, max_files=1))
    from broadsheet.operators.events import TYPE, counted_events
    ev = counted_events(log)
    want = ev.groupBy("ad_id", F.window("event_ts", "1 hour").start.alias("window_start")).agg(
        F.count_if(F.col(TYPE) == "impression").alias("impressions"),
        F.count_if(F.col(TYPE) == "click").alias("clicks"),
        F.count_if(F.col(TYPE) == "conversion").alias("conversions"),
        (F.coalesce(F.sum("cost_micros"), F.lit(0)) / 1e6).alias("cost"),
        (F.coalesce(F.sum("revenue_micros"), F.lit(0)) / 1e6).alias("revenue"))
    assert got == rows_of(want)


def test_stream_article_upsert_equals_batch_upsert(spark, small_dir):
    wh = Warehouse.fresh(spark, "test")
    src = f"{wh.root}/src"
    feed = read_source(spark, small_dir, "article_updates")
    feed.repartition(3).write.mode("overwrite").parquet(src)
    start = build_dimension(read_source(spark, small_dir, "bronze_articles"), DIM_ARTICLES)
    got = S.article_upsert_job(spark, src, feed.schema, start, wh, max_files=1)
    want = C.upsert_dim_articles(spark, small_dir)
    cols = [*DIM_ARTICLES.columns, DIM_ARTICLES.hash_col]
    assert rows_of(got.select(*cols)) == rows_of(want.select(*cols))
    sks = [r[0] for r in got.select(DIM_ARTICLES.sk_col).collect()]
    assert len(set(sks)) == len(sks)


def test_distinct_reader_estimates_within_bounds(spark, mid_dir):
    exact = {r.article_id: r.n for r in read_source(spark, mid_dir, "page_views").groupBy("article_id").agg(
        F.count_distinct("user_id").alias("n")).collect()}
    for r in E.approx_distinct_readers(spark, mid_dir).collect():
        n = exact[r.article_id]
        if n < 100:
            assert r.readers_estimate == n
        else:
            assert abs(r.readers_estimate - n) <= 0.05 * n


def test_top_articles_are_those_above_the_share(spark, small_dir):
    views = [r.article_id for r in read_source(spark, small_dir, "page_views").select("article_id").collect()]
    counts = Counter(views)
    got = {r.article_id: r.views_estimate for r in E.approx_top_articles(spark, small_dir).collect()}
    assert got == {a: n for a, n in counts.items() if n >= 0.005 * len(views)}


def test_advertiser_reach_within_bounds(spark, odd_dir):
    advertiser = {r.ad_id: r.advertiser for r in build_dimension(
        read_source(spark, odd_dir, "bronze_ads"), DIM_ADS).select("ad_id", "advertiser").collect()}
    seen = {}
    for r in read_source(spark, odd_dir, "ad_events").select(
            "event_id", "event_type", "user_id", "ad_id", F.to_date("event_ts").alias("day")).collect():
        if (r.event_type or "").strip().lower() == "impression" and r.user_id is not None:
            name = (advertiser.get(r.ad_id) or "").strip().lower() or None
            events, readers = seen.setdefault((name, r.day), (set(), set()))
            events.add(r.event_id)
            readers.add(r.user_id)
    got = {(r.advertiser, r.event_date): r for r in E.approx_advertiser_reach(spark, odd_dir).collect()}
    assert got.keys() == seen.keys()
    for key, (events, readers) in seen.items():
        assert got[key].impressions == len(events)
        assert abs(got[key].reach_estimate - len(readers)) <= 0.05 * len(readers)


def test_read_time_quantiles_rank_error(spark, small_dir):
    got = {r.category: r for r in E.approx_read_time_quantiles(spark, small_dir).collect()}
    v = read_source(spark, small_dir, "page_views").filter("read_time_seconds >= 0")
    arts = R.article_attrs(spark, small_dir).select("article_id", F.lower(F.trim("category")).alias("c"))
    vals = {}
    for r in v.join(arts, "article_id", "left").collect():
        c = r.c if r.c else None
        vals.setdefault(c, []).append(r.read_time_seconds)
    for c, xs in vals.items():
        xs.sort()
        n = len(xs)
        assert got[c].views == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            val = getattr(got[c], name)
            lo, hi = xs.index(val), n - 1 - xs[::-1].index(val)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_propensity_model_quality(spark, mid_dir):
    scored = P.click_propensity_model(spark, mid_dir)
    views = read_source(spark, mid_dir, "page_views").select("view_id", "clicked_ad")
    rows = scored.join(views, "view_id").collect()
    assert rows and all(0.0 <= r.click_probability <= 1.0 for r in rows)
    pos = [r.click_probability for r in rows if r.clicked_ad == 1]
    neg = [r.click_probability for r in rows if r.clicked_ad == 0]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    assert wins / (len(pos) * len(neg)) >= 0.60
    rate = len(pos) / len(rows)
    assert abs(sum(r.click_probability for r in rows) / len(rows) - rate) <= 0.02


def test_late_view_bridges_sessions_across_batches(spark):
    import datetime as dt
    wh = Warehouse.fresh(spark, "test")
    t0 = dt.datetime(2026, 1, 1, 23, 50, tzinfo=dt.timezone.utc)
    schema = ("view_id long, user_id string, article_id string, event_ts timestamp, read_time_seconds long")

    def batch(rows):
        return spark.createDataFrame(rows, schema)

    m = dt.timedelta(minutes=1)
    # Made-up views: two sessions 50 minutes apart (across midnight), and another reader far away.
    S.sessionise_batch(batch([(1, "r", "a", t0, 10), (2, "r", "b", t0 + 50 * m, 20),
                              (3, "q", "a", t0 + 600 * m, None)]), wh)
    first = wh.table(spark, "gold", S.SESSION_TABLE)
    assert first.filter("user_id = 'r'").count() == 2
    # A late view 25 minutes in joins both; a replayed batch changes nothing.
    for _ in range(2):
        S.sessionise_batch(batch([(4, "r", "a", t0 + 25 * m, -1)]), wh)
    got = sorted(tuple(r) for r in wh.table(spark, "gold", S.SESSION_TABLE).select(*S.SESSION_COLUMNS).collect())
    assert [(u, v, a, t) for u, _, _, v, a, t in got] == [("q", 1, 1, 0), ("r", 3, 2, 30)]
    r = [g for g in got if g[0] == "r"][0]
    assert (r[2] - r[1]) == 50 * m
