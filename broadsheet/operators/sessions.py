"""Sessionisation by inactivity gap that does not put a heavy reader on one task.

A plain ``lag`` window partitioned by reader sends all of an automated reader's views to
one task. Here views are first cut into fragments within (reader, UTC day) groups, so a
heavy reader's days spread over many tasks. Fragments are then chained per reader, which
touches only a few rows per reader per day, and every view is labelled with the start of
its session. The final aggregation is an ordinary map-side-combined group-by.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from broadsheet.functions.timecols import utc_date

GAP_SECONDS = 30 * 60


def label_sessions(views: DataFrame, user: str = "user_id", ts: str = "event_ts",
                   gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Add ``session_start`` to every view: a gap longer than ``gap_seconds`` starts a session.

    A gap of exactly ``gap_seconds`` continues the session. Rows with a NULL reader are
    dropped.
    """
    gap = F.lit(gap_seconds * 1_000_000)
    micros = F.unix_micros(F.col(ts))
    v = views.filter(F.col(user).isNotNull()).withColumns({"__chunk": utc_date(ts), "__us": micros})
    w1 = Window.partitionBy(user, "__chunk").orderBy("__us")
    prev = F.lag("__us").over(w1)
    starts = F.when(prev.isNull() | (F.col("__us") - prev > gap), 1).otherwise(0)
    v = v.withColumn("__new", starts)
    v = v.withColumn("__frag", F.sum("__new").over(w1.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    frags = v.groupBy(user, "__chunk", "__frag").agg(F.min("__us").alias("__fs"), F.max("__us").alias("__fe"))
    w2 = Window.partitionBy(user).orderBy("__fs")
    prev_end = F.max("__fe").over(w2.rowsBetween(Window.unboundedPreceding, -1))
    frags = frags.withColumn("__snew", prev_end.isNull() | (F.col("__fs") - prev_end > gap))
    frags = frags.withColumn("__sstart", F.max(F.when(F.col("__snew"), F.col("__fs"))).over(
        w2.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    labelled = v.join(frags.select(user, "__chunk", "__frag", "__sstart"), [user, "__chunk", "__frag"])
    return labelled.withColumn("session_start", F.timestamp_micros(F.col("__sstart"))).drop(
        "__chunk", "__us", "__new", "__frag", "__sstart")


def summarise_sessions(labelled: DataFrame, user: str = "user_id", ts: str = "event_ts") -> DataFrame:
    """One row per (reader, session): end, views, distinct articles, total measured read time."""
    rt = F.col("read_time_seconds")
    return labelled.groupBy(user, "session_start").agg(
        F.max(ts).alias("session_end"),
        F.count(F.lit(1)).alias("views"),
        F.count_distinct("article_id").alias("articles"),
        F.coalesce(F.sum(F.when(rt >= 0, rt)), F.lit(0)).cast("bigint").alias("total_read_time"),
    ).select(user, "session_start", "session_end", "views", "articles", "total_read_time")


def sessions(views: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Reader sessions split by more than ``gap_seconds`` of inactivity."""
    return summarise_sessions(label_sessions(views, gap_seconds=gap_seconds))
