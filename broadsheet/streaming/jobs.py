"""Structured Streaming jobs over the live logs.

Each job reads a log as a file stream (new files are new micro-batches), keeps its
progress in a checkpoint folder under the warehouse, and writes with an exactly-once
sink: either Spark's file sink or ``foreachBatch`` with an idempotent keyed upsert, so a
restart from the recorded progress neither loses nor repeats rows. The ``*_job``
functions take the source path and a :class:`Warehouse`; the named jobs run them over a
raw table until all available data is processed and return the result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from broadsheet.functions.keys import hash_key
from broadsheet.functions.text import EVENT_TYPES, event_type
from broadsheet.functions.timecols import utc_date
from broadsheet.operators.dimensions import DIM_ARTICLES, DIMENSIONS, build_dimension
from broadsheet.operators.sessions import GAP_SECONDS, sessions
from broadsheet.operators.surrogate import assign_surrogate_keys
from broadsheet.operators.upsert import replace_rows, upsert_table
from broadsheet.plans.changes import CHANGE_ORDER
from broadsheet.plans.gold import VIEW_ENGAGEMENT_COLUMNS, engagement_from_views_df
from broadsheet.plans.silver import bronze_name
from broadsheet.sources.tables import append_rows, overwrite_table, read_source
from broadsheet.warehouse import Warehouse, overwrite_partitions

EVENTS_TABLE = "ad_events_stream"


def table_source(tables_dir: str, name: str) -> str:
    """Stream path of one raw table file; the glob matches exactly ``<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}[.]parquet"


def read_stream(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {query.name} failed: {query.exception()}")


def checkpoint(wh: Warehouse, name: str) -> str:
    return f"{wh.root}/_checkpoints/{name}"


def _start(writer, wh: Warehouse, name: str, available_now: bool = True):
    writer = writer.option("checkpointLocation", checkpoint(wh, name)).queryName(f"{name}_{wh.database('state')}")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer


def store_new_events(batch: DataFrame, wh: Warehouse, table: str = EVENTS_TABLE) -> DataFrame:
    """Add the events of a micro-batch that the silver table doesn't hold yet; return the table.

    However late a copy arrives, its event is found: copies share their day, so only the
    days that the batch touches are looked up. A replayed batch adds nothing.
    """
    spark = batch.sparkSession
    batch = batch.withColumn("event_date", utc_date("event_ts")).dropDuplicates(["event_id"])
    if wh.exists(spark, "silver", table):
        days = [r[0] for r in batch.select("event_date").distinct().collect()]
        held = wh.table(spark, "silver", table).filter(F.col("event_date").isin(days)).select("event_id")
        batch = batch.join(held, "event_id", "left_anti")
    return append_rows(batch, wh, "silver", table, ("event_date",))


def ad_events_dedup_job(spark: SparkSession, source: str, schema, wh: Warehouse,
                        max_files: int | None = None) -> DataFrame:
    q = _start(read_stream(spark, source, schema, max_files).writeStream.foreachBatch(
        lambda df, bid: store_new_events(df, wh)), wh, "ad_events_dedup").start()
    run_to_end(q)
    return wh.table(spark, "silver", EVENTS_TABLE).select(*schema.names)


def stream_ad_events_dedup(spark: SparkSession, tables_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """Redelivered ad events dropped as the log streams in; the deduplicated log read back."""
    schema = read_source(spark, tables_dir, "ad_events").schema
    return ad_events_dedup_job(spark, table_source(tables_dir, "ad_events"), schema, wh or Warehouse.fresh(spark))


HOURLY_KEYS = ("ad_id", "window_start")
# Independent DuckDB SQL of the hourly table's final state (the same aggregation done once).
AD_HOURLY_KPIS_SQL = (
    "WITH ev AS (SELECT DISTINCT ON (event_id) *, lower(trim(event_type)) AS type FROM ad_events "
    "WHERE lower(trim(event_type)) IN ('impression', 'click', 'conversion')) "
    "SELECT ad_id, time_bucket(INTERVAL 1 HOUR, event_ts) AS window_start, "
    "count(*) FILTER (WHERE type = 'impression') AS impressions, count(*) FILTER (WHERE type = 'click') AS clicks, "
    "count(*) FILTER (WHERE type = 'conversion') AS conversions, "
    "CAST(coalesce(sum(cost_micros), 0) AS DOUBLE) / 1e6 AS cost, "
    "CAST(coalesce(sum(revenue_micros), 0) AS DOUBLE) / 1e6 AS revenue FROM ev GROUP BY ALL")


def refresh_hours(batch: DataFrame, wh: Warehouse, table: str = "ad_hourly_kpis") -> None:
    """Store a micro-batch's new events and recompute the hours of the ads that it touches.

    The hours are summed from the stored events, so a batch replayed after a failure ends
    with the same table. Only the touched days of both tables are read or rewritten.
    """
    events = store_new_events(batch, wh, f"{table}_events")
    hour = F.window("event_ts", "1 hour").start
    touched = batch.select("ad_id", hour.alias("window_start"), utc_date("event_ts").alias("event_date")).distinct()
    days = [r[0] for r in touched.select("event_date").distinct().collect()]
    typed = (events.filter(F.col("event_date").isin(days)).withColumn("__type", event_type("event_type"))
             .filter(F.col("__type").isin(*EVENT_TYPES)).withColumn("window_start", hour))
    summed = typed.join(touched.select(*HOURLY_KEYS), list(HOURLY_KEYS), "left_semi").groupBy(*HOURLY_KEYS, "event_date").agg(
        F.count_if(F.col("__type") == "impression").alias("impressions"),
        F.count_if(F.col("__type") == "click").alias("clicks"),
        F.count_if(F.col("__type") == "conversion").alias("conversions"),
        F.coalesce(F.sum("cost_micros"), F.lit(0)).alias("cost_micros"),
        F.coalesce(F.sum("revenue_micros"), F.lit(0)).alias("revenue_micros"))
    upsert_table(summed, wh, "gold", table, [*HOURLY_KEYS, "event_date"], ("event_date",))


def ad_hourly_kpis_job(spark: SparkSession, source: str, schema, wh: Warehouse,
                       max_files: int | None = None, table: str = "ad_hourly_kpis") -> DataFrame:
    q = _start(read_stream(spark, source, schema, max_files).writeStream.foreachBatch(
        lambda df, bid: refresh_hours(df, wh, table)), wh, "ad_hourly_kpis").start()
    run_to_end(q)
    t = wh.table(spark, "gold", table)
    return t.select(*HOURLY_KEYS, "impressions", "clicks", "conversions",
                    (F.col("cost_micros") / F.lit(1e6)).alias("cost"),
                    (F.col("revenue_micros") / F.lit(1e6)).alias("revenue"))


def stream_ad_hourly_kpis(spark: SparkSession, tables_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """Live hourly delivery and money per ad; late events update their hour."""
    schema = read_source(spark, tables_dir, "ad_events").schema
    return ad_hourly_kpis_job(spark, table_source(tables_dir, "ad_events"), schema, wh or Warehouse.fresh(spark))


ARTICLE_TABLE = "dim_articles_live"


def upsert_article_batch(batch: DataFrame, wh: Warehouse, table: str = ARTICLE_TABLE) -> None:
    """Apply one micro-batch of article changes; a row only takes a newer version than it holds."""
    spark = batch.sparkSession
    spec = DIM_ARTICLES
    hashed = batch.withColumn(spec.hash_col, hash_key(*spec.key))
    latest = hashed.groupBy(spec.hash_col).agg(F.max(F.struct(*CHANGE_ORDER, *spec.columns)).alias("__c")).select(
        spec.hash_col, *[F.col(f"__c.{c}").alias(c) for c in (*spec.columns, *CHANGE_ORDER)])
    dim = wh.table(spark, "silver", table)
    held = dim.select(spec.hash_col, spec.sk_col, F.col("updated_at").alias("__u"), F.col("change_id").alias("__c"))
    j = latest.join(held, spec.hash_col, "left")
    newer = (F.col("__u").isNull() | (F.col("updated_at") > F.col("__u"))
             | ((F.col("updated_at") == F.col("__u")) & (F.col("change_id") > F.col("__c"))))
    changed = j.filter(F.col(spec.sk_col).isNotNull() & newer).drop("__u", "__c")
    start = dim.agg(F.max(spec.sk_col)).first()[0] or 0
    new = assign_surrogate_keys(j.filter(F.col(spec.sk_col).isNull()).drop(spec.sk_col, "__u", "__c"),
                                spec.hash_col, spec.sk_col, start_after=int(start))
    upsert_table(changed.unionByName(new), wh, "silver", table, [spec.hash_col])


def article_upsert_job(spark: SparkSession, source: str, schema, start_dim: DataFrame, wh: Warehouse,
                       max_files: int | None = None, table: str = ARTICLE_TABLE) -> DataFrame:
    if not wh.exists(spark, "silver", table):
        overwrite_table(start_dim.withColumns({"updated_at": F.lit(None).cast("timestamp"),
                                               "change_id": F.lit(None).cast("bigint")}), wh, "silver", table)
    q = _start(read_stream(spark, source, schema, max_files).writeStream.foreachBatch(
        lambda df, bid: upsert_article_batch(df, wh, table)), wh, "article_upsert").start()
    run_to_end(q)
    return wh.table(spark, "silver", table).select(*DIM_ARTICLES.columns, DIM_ARTICLES.hash_col,
                                                   DIM_ARTICLES.sk_col)


def stream_article_upsert(spark: SparkSession, tables_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """Keep the silver article dimension current from the streaming change feed."""
    start = build_dimension(read_source(spark, tables_dir, "bronze_articles"), DIM_ARTICLES)
    schema = read_source(spark, tables_dir, "article_updates").schema
    return article_upsert_job(spark, table_source(tables_dir, "article_updates"), schema, start,
                              wh or Warehouse.fresh(spark))


def engagement_enrichment_job(spark: SparkSession, source: str, schema, dims: dict[str, DataFrame],
                              wh: Warehouse, max_files: int | None = None) -> DataFrame:
    """Stream-static joins of live views against dimensions fixed at the start of the run."""
    static = {d.name: overwrite_table(dims[d.name], wh, "silver", d.name) for d in DIMENSIONS}
    views = read_stream(spark, source, schema, max_files)
    enriched = engagement_from_views_df(views, static["dim_users"], static["dim_articles"], static["dim_authors"],
                                        static["dim_ads"])
    out = wh.path("gold", "view_engagement_stream")
    q = _start(enriched.writeStream.format("parquet").option("path", out).outputMode("append"), wh,
               "engagement_enrichment").start()
    run_to_end(q)
    return spark.read.parquet(out).select(*VIEW_ENGAGEMENT_COLUMNS)


def stream_engagement_enrichment(spark: SparkSession, tables_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """Enrich live page views with dimension keys and attributes as they arrive."""
    dims = {d.name: build_dimension(read_source(spark, tables_dir, bronze_name(d)), d) for d in DIMENSIONS}
    schema = read_source(spark, tables_dir, "page_views").schema
    return engagement_enrichment_job(spark, table_source(tables_dir, "page_views"), schema, dims,
                                     wh or Warehouse.fresh(spark))


SESSION_VIEWS = "reader_views"
SESSION_COLUMNS = ("user_id", "session_start", "session_end", "views", "articles", "total_read_time")
SESSION_TABLE = "reader_sessions"


def sessionise_batch(batch: DataFrame, wh: Warehouse, gap_seconds: int = GAP_SECONDS) -> None:
    """Add a micro-batch of views and rebuild only the sessions it can change.

    Views are kept in a silver table partitioned by UTC day (upserted on view_id, so a
    replayed batch changes nothing). Only sessions within ``gap_seconds`` of a new view can
    join, grow or bridge, so per reader the rebuilt span runs from the earliest such
    session (or new view) to the latest. Sessions outside it are more than the gap away
    and stay as they are; the sessions table, partitioned by start day, is rewritten only
    in the days the span touches.
    """
    spark = batch.sparkSession
    gap = F.lit(gap_seconds * 1_000_000)
    views = batch.filter(F.col("user_id").isNotNull()).withColumn("view_date", utc_date("event_ts"))
    stored = upsert_table(views, wh, "silver", SESSION_VIEWS, ["view_id"], ("view_date",))
    bounds = views.groupBy("user_id").agg(F.min(F.unix_micros("event_ts")).alias("__lo"),
                                          F.max(F.unix_micros("event_ts")).alias("__hi"))
    exists = wh.exists(spark, "gold", SESSION_TABLE)
    if exists:
        old = wh.table(spark, "gold", SESSION_TABLE)
        near = (old.join(bounds, "user_id")
                .filter((F.unix_micros("session_start") - gap <= F.col("__hi"))
                        & (F.unix_micros("session_end") + gap >= F.col("__lo"))))
        reach = near.groupBy("user_id").agg(F.min(F.unix_micros("session_start")).alias("__s0"),
                                             F.max(F.unix_micros("session_end")).alias("__s1"))
        span = bounds.join(reach, "user_id", "left").select(
            "user_id", F.least("__lo", F.coalesce("__s0", "__lo")).alias("__lo"),
            F.greatest("__hi", F.coalesce("__s1", "__hi")).alias("__hi"))
    else:
        span = bounds
    us = F.unix_micros("event_ts")
    reach_all = span.agg(F.min("__lo"), F.max("__hi")).first()
    if reach_all[0] is None:
        return
    days = F.col("view_date").between(*[F.to_date(F.timestamp_micros(F.lit(t))) for t in reach_all])
    in_span = stored.filter(days).join(span, "user_id").filter((us >= F.col("__lo")) & (us <= F.col("__hi")))
    rebuilt = sessions(in_span.drop("__lo", "__hi"), gap_seconds).withColumn("start_date", utc_date("session_start"))
    if not exists:
        overwrite_table(rebuilt, wh, "gold", SESSION_TABLE, ("start_date",))
        return
    dropped = near.select("user_id", "session_start")
    replace_rows(rebuilt, dropped, wh, "gold", SESSION_TABLE, ["user_id", "session_start"], ("start_date",))


def reader_sessions_job(spark: SparkSession, source: str, schema, wh: Warehouse,
                        max_files: int | None = None) -> DataFrame:
    q = _start(read_stream(spark, source, schema, max_files).writeStream.foreachBatch(
        lambda df, bid: sessionise_batch(df, wh)), wh, "reader_sessions").start()
    run_to_end(q)
    return wh.table(spark, "gold", SESSION_TABLE).select(*SESSION_COLUMNS)


def stream_reader_sessions(spark: SparkSession, tables_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """Sessionise the live reading log; late views merge or bridge sessions."""
    schema = read_source(spark, tables_dir, "page_views").schema
    return reader_sessions_job(spark, table_source(tables_dir, "page_views"), schema, wh or Warehouse.fresh(spark))


def landing_ingest_job(spark: SparkSession, landing_dir: str, schema, wh: Warehouse, table: str = "ad_events",
                       max_files: int | None = None) -> DataFrame:
    """Append every new landing file to a bronze table exactly once.

    Each micro-batch replaces the partition named after it, so one that is replayed after a
    stop takes the place of what it had written.
    """
    def append(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("ingest_batch", F.lit(batch_id))
        if not wh.exists(spark, "bronze", table):
            overwrite_table(rows, wh, "bronze", table, ("ingest_batch",), rebalance=False)
        else:
            wh.table(spark, "bronze", table)
            overwrite_partitions(rows, wh.name("bronze", table))

    q = _start(read_stream(spark, landing_dir, schema, max_files).writeStream.foreachBatch(append), wh, f"landing_{table}").start()
    run_to_end(q)
    return wh.table(spark, "bronze", table).select(*schema.names)
