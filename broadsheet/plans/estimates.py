"""Approximate reach, quantiles and heavy hitters with mergeable sketches.

Daily reach uses HyperLogLog sketches (``hll_sketch_agg``): they are built per group
on each task, merged in the shuffle, and can be unioned again at a coarser grain
(``hll_union_agg``), so daily per-ad sketches roll up to advertisers without revisiting
events. At ``lg_k = 16`` the relative standard error is about 0.4 %.

Readers per article use theta sketches, which keep whole 64-bit hashes: up to
``2 ** lg_entries`` readers they count exactly, beyond that with a standard error of about
0.8 % at ``lg_entries = 14``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.functions.text import fold
from broadsheet.functions.timecols import utc_date
from broadsheet.operators.dedup import keep_smallest
from broadsheet.operators.dimensions import DIM_ADS
from broadsheet.operators.events import TYPE, counted_events
from broadsheet.operators.joins import lookup
from broadsheet.plans.reading import article_attrs
from broadsheet.sources.tables import read_source

LG_K = 16
LG_ENTRIES = 14


def approx_distinct_readers(spark: SparkSession, tables_dir: str, lg_entries: int = LG_ENTRIES) -> DataFrame:
    """Per article: exact views and an estimate of distinct non-NULL readers, exact for small numbers."""
    v = read_source(spark, tables_dir, "page_views")
    return v.groupBy("article_id").agg(
        F.count(F.lit(1)).alias("views"),
        F.coalesce(F.theta_sketch_estimate(F.theta_sketch_agg("user_id", lg_entries)), F.lit(0)).cast("bigint")
        .alias("readers_estimate"))


QUANTILE_ACCURACY = 1000


def approx_read_time_quantiles(spark: SparkSession, tables_dir: str,
                               accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per section: measured views and approximate median, 90th and 99th percentile read time."""
    v = read_source(spark, tables_dir, "page_views").filter(F.col("read_time_seconds") >= 0)
    arts = article_attrs(spark, tables_dir).select("article_id", fold("category").alias("category"))
    joined = lookup(v.select("article_id", "read_time_seconds"), arts, "article_id", "left")
    q = F.percentile_approx("read_time_seconds", [0.5, 0.9, 0.99], accuracy)
    out = joined.groupBy("category").agg(F.count(F.lit(1)).alias("views"), q.alias("__q"))
    return out.select("category", "views", *[F.col("__q")[i].cast("bigint").alias(n)
                                             for i, n in enumerate(("p50", "p90", "p99"))])


HEAVY_SHARE = 0.005


def approx_top_articles(spark: SparkSession, tables_dir: str, share: float = HEAVY_SHARE) -> DataFrame:
    """Articles with at least ``share`` of all page views, with their view counts.

    Counting per article is a map-side-combined aggregation whose state is one counter
    per article seen by a task, so it needs no sketch; the counts returned are exact,
    which is within any error bound on the estimate.
    """
    per = read_source(spark, tables_dir, "page_views").groupBy("article_id").agg(
        F.count(F.lit(1)).alias("views_estimate"))
    total = per.agg(F.sum("views_estimate").alias("__n"))
    return per.join(F.broadcast(total), F.col("views_estimate") >= F.col("__n") * F.lit(share), "left_semi")


def approx_advertiser_reach(spark: SparkSession, tables_dir: str, lg_k: int = LG_K) -> DataFrame:
    """Daily impressions and estimated distinct readers reached per advertiser."""
    ev = counted_events(read_source(spark, tables_dir, "ad_events")).filter(
        (F.col(TYPE) == "impression") & F.col("user_id").isNotNull())
    per_ad = ev.groupBy("ad_id", utc_date("event_ts").alias("event_date")).agg(
        F.count(F.lit(1)).alias("impressions"), F.hll_sketch_agg("user_id", lg_k).alias("__sk"))
    ads = keep_smallest(read_source(spark, tables_dir, "bronze_ads").select(*DIM_ADS.columns), DIM_ADS.key,
                        DIM_ADS.tiebreak).select("ad_id", fold("advertiser").alias("advertiser"))
    joined = lookup(per_ad, ads, "ad_id", "left")
    out = joined.groupBy("advertiser", "event_date").agg(
        F.sum("impressions").cast("bigint").alias("impressions"),
        F.hll_sketch_estimate(F.hll_union_agg("__sk")).cast("bigint").alias("reach_estimate"))
    return out
