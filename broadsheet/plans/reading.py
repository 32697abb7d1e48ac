"""Reading behaviour from the page-view log.

Reports that need an attribute of the article or reader first aggregate views down to
(article, reader) or (reader, hour) grain, and only then look the attribute up, so the
front-page article and the automated reader reach the join as a handful of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from broadsheet.functions.kpis import ratio_half_up, ratio_half_up_sql
from broadsheet.functions.text import fold
from broadsheet.functions.timecols import utc_date, utc_hour
from broadsheet.operators.dedup import keep_smallest
from broadsheet.operators.dimensions import DIM_USERS, primary_articles
from broadsheet.operators.joins import lookup
from broadsheet.operators.sessions import sessions
from broadsheet.plans.silver import DIM_USERS_SQL, PRIMARY_ARTICLES_SQL, fold_sql
from broadsheet.sources.tables import read_source

# Independent DuckDB SQL used to cross-check the Spark plans.
DAILY_ACTIVE_READERS_SQL = (
    "WITH v AS (SELECT *, CAST(timezone('UTC', event_ts) AS DATE) AS d FROM page_views), "
    "f AS (SELECT user_id, min(d) AS d FROM v WHERE user_id IS NOT NULL GROUP BY user_id), "
    "n AS (SELECT d, count(*) AS k FROM f GROUP BY d) "
    "SELECT v.d AS event_date, count(*) AS views, count(DISTINCT user_id) AS readers, "
    "count(*) FILTER (WHERE user_id IS NULL) AS anonymous_views, CAST(coalesce(any_value(n.k), 0) AS BIGINT) "
    "AS new_readers FROM v LEFT JOIN n ON v.d = n.d GROUP BY v.d")
CTR_BY_SCROLL_BUCKET_SQL = (
    "WITH v AS (SELECT CAST(least(floor(scroll_depth / 10) * 10, 90) AS INTEGER) AS bucket, clicked_ad "
    "FROM page_views WHERE ad_id IS NOT NULL AND scroll_depth BETWEEN 0 AND 100), "
    "g AS (SELECT bucket, count(*) AS ad_views, count(*) FILTER (WHERE clicked_ad = 1) AS clicks FROM v GROUP BY 1) "
    f"SELECT *, {ratio_half_up_sql('clicks', 'ad_views', 4)} AS ctr FROM g")
AD_FILL_RATE_SQL = (
    "WITH g AS (SELECT article_id, CAST(timezone('UTC', event_ts) AS DATE) AS event_date, count(*) AS views, "
    "count(ad_id) AS ad_views, count(DISTINCT ad_id) AS distinct_ads FROM page_views GROUP BY ALL) "
    f"SELECT article_id, event_date, views, ad_views, {ratio_half_up_sql('ad_views', 'views', 4)} AS fill_rate, "
    "distinct_ads FROM g")
# Means as exact integer sums divided once (scroll depth in hundredths), as the Spark plans do.
_RT_MEAN_SQL = ("CAST(sum(v.read_time_seconds) FILTER (WHERE v.read_time_seconds >= 0) AS DOUBLE) / "
                "nullif(count(v.read_time_seconds) FILTER (WHERE v.read_time_seconds >= 0), 0)")
_DEPTH_SQL = ("count(*) AS views, count(DISTINCT v.user_id) AS readers, "
              f"{_RT_MEAN_SQL} AS avg_read_time, "
              "CAST(sum(CAST(round(CAST(v.scroll_depth AS DECIMAL(12, 2)) * 100) AS BIGINT)) FILTER (WHERE "
              "v.scroll_depth BETWEEN 0 AND 100) AS DOUBLE) / nullif(count(v.scroll_depth) FILTER (WHERE "
              "v.scroll_depth BETWEEN 0 AND 100), 0) / 100.0 AS avg_scroll_depth")
AUTHOR_ENGAGEMENT_SUMMARY_SQL = (
    f"WITH a1 AS ({PRIMARY_ARTICLES_SQL}) SELECT a1.author_id, count(DISTINCT v.article_id) AS articles_read, "
    f"{_DEPTH_SQL} FROM page_views v JOIN a1 ON v.article_id = a1.article_id GROUP BY a1.author_id")
CATEGORY_LOCATION_ENGAGEMENT_SQL = (
    f"WITH a1 AS ({PRIMARY_ARTICLES_SQL}), u AS ({DIM_USERS_SQL}) "
    f"SELECT {fold_sql('a1.category')} AS category, {fold_sql('u.location')} AS location, {_DEPTH_SQL} "
    f"FROM page_views v LEFT JOIN a1 ON v.article_id = a1.article_id LEFT JOIN u ON v.user_id = u.user_id "
    f"GROUP BY ALL")
TOP_ARTICLES_PER_CATEGORY_SQL = (
    f"WITH a1 AS ({PRIMARY_ARTICLES_SQL}), c AS (SELECT article_id, count(*) AS views FROM page_views GROUP BY ALL), "
    f"r AS (SELECT {fold_sql('a1.category')} AS category, c.article_id, c.views FROM c LEFT JOIN a1 "
    f"ON c.article_id = a1.article_id) SELECT category, CAST(rank AS INTEGER) AS rank, article_id, views FROM ("
    f"SELECT *, row_number() OVER (PARTITION BY category ORDER BY views DESC, article_id) AS rank FROM r) "
    f"WHERE rank <= 10")
HOURLY_TRAFFIC_BY_LOCATION_SQL = (
    f"WITH u AS ({DIM_USERS_SQL}) SELECT {fold_sql('u.location')} AS location, "
    f"date_trunc('hour', timezone('UTC', v.event_ts)) AS hour, count(*) AS views, "
    f"count(DISTINCT v.user_id) AS readers, count(v.ad_id) AS ad_views "
    f"FROM page_views v LEFT JOIN u ON v.user_id = u.user_id GROUP BY ALL")
ARTICLE_FRESHNESS_ENGAGEMENT_SQL = (
    f"WITH a1 AS ({PRIMARY_ARTICLES_SQL}) SELECT CAST(datediff('day', a1.publish_date, "
    f"CAST(timezone('UTC', v.event_ts) AS DATE)) AS INTEGER) AS age_days, count(*) AS views, "
    f"count(DISTINCT v.article_id) AS articles, {_RT_MEAN_SQL} AS avg_read_time "
    f"FROM page_views v JOIN a1 ON v.article_id = a1.article_id WHERE a1.publish_date IS NOT NULL GROUP BY 1")
READER_SESSIONS_SQL = (
    "WITH v AS (SELECT *, lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts, view_id) AS p "
    "FROM page_views WHERE user_id IS NOT NULL), f AS (SELECT *, sum(CASE WHEN p IS NULL OR "
    "epoch_us(event_ts) - epoch_us(p) > 1800000000 THEN 1 ELSE 0 END) OVER (PARTITION BY user_id "
    "ORDER BY event_ts, view_id ROWS UNBOUNDED PRECEDING) AS s FROM v) "
    "SELECT user_id, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS views, "
    "count(DISTINCT article_id) AS articles, CAST(coalesce(sum(read_time_seconds) FILTER "
    "(WHERE read_time_seconds >= 0), 0) AS BIGINT) AS total_read_time FROM f GROUP BY user_id, s")
BOT_READER_DETECTION_SQL = (
    "WITH g AS (SELECT user_id, count(*) AS views, count(*) FILTER (WHERE read_time_seconds >= 0) AS measured_views, "
    "count(*) FILTER (WHERE read_time_seconds BETWEEN 0 AND 2) AS s, count(*) FILTER (WHERE clicked_ad = 1) AS "
    "ad_clicks FROM page_views WHERE user_id IS NOT NULL GROUP BY user_id) "
    f"SELECT user_id, views, measured_views, {ratio_half_up_sql('s', 'measured_views', 4)} AS short_share, ad_clicks "
    "FROM g WHERE views >= 200 AND measured_views > 0 AND s * 10 >= measured_views * 9")



def _views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_source(spark, tables_dir, "page_views")


def _measured_rt() -> Column:
    return F.when(F.col("read_time_seconds") >= 0, F.col("read_time_seconds"))


def _scroll_cents() -> Column:
    # Scroll depth has two decimals; summing it as integer hundredths keeps means exact
    # and independent of partitioning.
    return F.when((F.col("scroll_depth") >= 0) & (F.col("scroll_depth") <= 100), F.round(F.col("scroll_depth").cast("decimal(12,2)") * 100, 0).cast("bigint"))


def depth_partials() -> list[Column]:
    """Sums and counts from which mean read time and mean scroll depth are finished."""
    return [
        F.count(F.lit(1)).alias("views"),
        F.sum(_measured_rt()).alias("__rt_sum"),
        F.count(_measured_rt()).alias("__rt_n"),
        F.sum(_scroll_cents()).alias("__sc_sum"),
        F.count(_scroll_cents()).alias("__sc_n"),
    ]


def depth_rollup() -> list[Column]:
    return [
        F.sum("views").cast("bigint").alias("views"),
        F.sum("__rt_sum").alias("__rt_sum"),
        F.sum("__rt_n").alias("__rt_n"),
        F.sum("__sc_sum").alias("__sc_sum"),
        F.sum("__sc_n").alias("__sc_n"),
    ]


def depth_means(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "avg_read_time": F.when(F.col("__rt_n") > 0, F.col("__rt_sum") / F.col("__rt_n")),
        "avg_scroll_depth": F.when(F.col("__sc_n") > 0, F.col("__sc_sum") / F.col("__sc_n") / F.lit(100.0)),
    })


def user_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reader location as the reader dimension keeps it, trimmed and lower-cased."""
    users = keep_smallest(read_source(spark, tables_dir, "bronze_users").select(*DIM_USERS.columns),
                          DIM_USERS.key, DIM_USERS.tiebreak)
    return users.select("user_id", fold("location").alias("location"))


def article_attrs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each article once (lowest author_id), as the facts attach it."""
    return primary_articles(read_source(spark, tables_dir, "bronze_articles"))


def ad_fill_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per article and UTC day: views, views carrying an ad, fill rate and distinct ads."""
    v = _views(spark, tables_dir)
    out = v.groupBy("article_id", utc_date("event_ts").alias("event_date")).agg(
        F.count(F.lit(1)).alias("views"),
        F.count("ad_id").alias("ad_views"),
        F.count_distinct("ad_id").alias("distinct_ads"))
    return out.select("article_id", "event_date", "views", "ad_views",
                      ratio_half_up("ad_views", "views", 4).alias("fill_rate"), "distinct_ads")


BOT_MIN_VIEWS = 200
BOT_SHORT_SECONDS = 2
BOT_MIN_SHORT_SHARE = (9, 10)


def bot_reader_detection(spark: SparkSession, tables_dir: str, min_views: int = BOT_MIN_VIEWS,
                         short_seconds: int = BOT_SHORT_SECONDS,
                         min_share: tuple[int, int] = BOT_MIN_SHORT_SHARE) -> DataFrame:
    """Readers with many views that are almost all read in a couple of seconds."""
    v = _views(spark, tables_dir).filter(F.col("user_id").isNotNull())
    per = v.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("views"),
        F.count(_measured_rt()).alias("measured_views"),
        F.count_if((F.col("read_time_seconds") >= 0) & (F.col("read_time_seconds") <= short_seconds)).alias("short_views"),
        F.count_if(F.col("clicked_ad") == 1).alias("ad_clicks"))
    num, den = min_share
    flagged = per.filter((F.col("views") >= min_views) & (F.col("measured_views") > 0)
                         & (F.col("short_views") * den >= F.col("measured_views") * num))
    return flagged.select("user_id", "views", "measured_views",
                          ratio_half_up("short_views", "measured_views", 4).alias("short_share"), "ad_clicks")


def author_engagement_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per author of the viewed articles: articles read, views, readers and mean depth."""
    v = _views(spark, tables_dir)
    per = v.groupBy("article_id", "user_id").agg(*depth_partials())
    arts = article_attrs(spark, tables_dir).select("article_id", "author_id")
    joined = lookup(per, arts, "article_id", "inner")
    out = joined.groupBy("author_id").agg(
        F.count_distinct("article_id").alias("articles_read"),
        F.count_distinct("user_id").alias("readers"),
        *depth_rollup())
    return depth_means(out).select("author_id", "articles_read", "views", "readers", "avg_read_time",
                                   "avg_scroll_depth")


def category_location_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views, readers and mean depth per (section, reader region)."""
    v = _views(spark, tables_dir)
    per = v.groupBy("article_id", "user_id").agg(*depth_partials())
    arts = article_attrs(spark, tables_dir).select("article_id", fold("category").alias("category"))
    joined = lookup(lookup(per, arts, "article_id", "left"), user_locations(spark, tables_dir), "user_id", "left")
    out = joined.groupBy("category", "location").agg(F.count_distinct("user_id").alias("readers"), *depth_rollup())
    return depth_means(out).select("category", "location", "views", "readers", "avg_read_time", "avg_scroll_depth")


def top_articles_per_category(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most viewed articles in each section (ties by article_id)."""
    per = _views(spark, tables_dir).groupBy("article_id").agg(F.count(F.lit(1)).alias("views"))
    arts = article_attrs(spark, tables_dir).select("article_id", fold("category").alias("category"))
    joined = lookup(per, arts, "article_id", "left")
    w = Window.partitionBy("category").orderBy(F.col("views").desc(), F.col("article_id").asc())
    ranked = joined.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("category", F.col("rank").cast("int").alias("rank"), "article_id", "views")


def daily_active_readers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: views, distinct readers, anonymous views and first-time readers."""
    v = _views(spark, tables_dir).withColumn("event_date", utc_date("event_ts"))
    per_reader_day = v.groupBy("event_date", "user_id").agg(F.count(F.lit(1)).alias("n"))
    daily = per_reader_day.groupBy("event_date").agg(
        F.sum("n").cast("bigint").alias("views"),
        F.count("user_id").alias("readers"),
        F.coalesce(F.sum(F.when(F.col("user_id").isNull(), F.col("n"))), F.lit(0)).cast("bigint")
        .alias("anonymous_views"))
    first = (per_reader_day.filter(F.col("user_id").isNotNull()).groupBy("user_id")
             .agg(F.min("event_date").alias("event_date"))
             .groupBy("event_date").agg(F.count(F.lit(1)).alias("new_readers")))
    return daily.join(first, "event_date", "left").select(
        "event_date", "views", "readers", "anonymous_views",
        F.coalesce("new_readers", F.lit(0)).cast("bigint").alias("new_readers"))


def reader_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reader sessions split by more than 30 minutes without a view."""
    return sessions(_views(spark, tables_dir))


def hourly_traffic_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views, readers and ad-carrying views per (reader region, UTC hour)."""
    v = _views(spark, tables_dir)
    per = v.groupBy("user_id", utc_hour("event_ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("views"), F.count("ad_id").alias("ad_views"))
    joined = lookup(per, user_locations(spark, tables_dir), "user_id", "left")
    return joined.groupBy("location", "hour").agg(
        F.sum("views").cast("bigint").alias("views"),
        F.count("user_id").alias("readers"),
        F.sum("ad_views").cast("bigint").alias("ad_views"))


def ctr_by_scroll_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ad click-through by scroll-depth decile (100 % falls in the 90 bucket)."""
    v = _views(spark, tables_dir).filter(F.col("ad_id").isNotNull() & (F.col("scroll_depth") >= 0) & (F.col("scroll_depth") <= 100))
    bucket = F.least(F.floor(F.col("scroll_depth") / 10) * 10, F.lit(90)).cast("int")
    out = v.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("ad_views"),
        F.count_if(F.col("clicked_ad") == 1).alias("clicks"))
    return out.withColumn("ctr", ratio_half_up("clicks", "ad_views", 4))


def article_freshness_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views, articles and mean read time by days between publication and the view."""
    v = _views(spark, tables_dir)
    per = v.groupBy("article_id", utc_date("event_ts").alias("event_date")).agg(
        F.count(F.lit(1)).alias("views"),
        F.sum(_measured_rt()).alias("__rt_sum"),
        F.count(_measured_rt()).alias("__rt_n"))
    arts = article_attrs(spark, tables_dir).select("article_id", "publish_date").filter(
        F.col("publish_date").isNotNull())
    joined = lookup(per, arts, "article_id", "inner").withColumn(
        "age_days", F.datediff("event_date", "publish_date").cast("int"))
    out = joined.groupBy("age_days").agg(
        F.sum("views").cast("bigint").alias("views"),
        F.count_distinct("article_id").alias("articles"),
        F.sum("__rt_sum").alias("__rt_sum"), F.sum("__rt_n").alias("__rt_n"))
    return out.select("age_days", "views", "articles",
                      F.when(F.col("__rt_n") > 0, F.col("__rt_sum") / F.col("__rt_n")).alias("avg_read_time"))
