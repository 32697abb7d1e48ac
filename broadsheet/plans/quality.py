"""Profiling, conflicts, orphans and cleaning of the raw tables before and into silver."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.functions.text import EVENT_TYPES, event_type
from broadsheet.functions.timecols import utc_date, whole_seconds_between
from broadsheet.operators.dedup import drop_redelivered
from broadsheet.operators.dimensions import DIM_ARTICLES, DIMENSIONS, key_versions, primary_articles
from broadsheet.operators.joins import lookup
from broadsheet.sources.tables import overwrite_table, read_source
from broadsheet.warehouse import Warehouse

# Independent DuckDB SQL used to cross-check the Spark plans.
DEDUP_AD_EVENTS_SQL = "SELECT DISTINCT ON (event_id) * FROM ad_events"
LATE_EVENT_QUARANTINE_SQL = (
    "SELECT DISTINCT ON (event_id) event_id, event_ts, ingested_at, CAST(timezone('UTC', event_ts) AS DATE) AS "
    "event_date, CAST(floor((epoch_us(ingested_at) - epoch_us(event_ts)) / 1e6) AS BIGINT) AS lag_seconds "
    "FROM ad_events WHERE epoch_us(ingested_at) - epoch_us(event_ts) > CAST(172800000000 AS BIGINT)")
ORPHAN_AD_EVENTS_SQL = (
    "SELECT DISTINCT ON (event_id) event_id, ad_id, article_id, "
    "ad_id NOT IN (SELECT ad_id FROM bronze_ads) AS missing_ad, "
    "article_id NOT IN (SELECT article_id FROM bronze_articles) AS missing_article FROM ad_events "
    "WHERE ad_id NOT IN (SELECT ad_id FROM bronze_ads) OR article_id NOT IN (SELECT article_id FROM bronze_articles)")
ARTICLES_WITHOUT_AUTHOR_SQL = (
    "WITH a AS (SELECT article_id, min(author_id) AS author_id FROM bronze_articles GROUP BY article_id "
    "HAVING count(author_id) > 0 UNION ALL SELECT article_id, NULL FROM bronze_articles GROUP BY article_id "
    "HAVING count(author_id) = 0) "
    "SELECT article_id, author_id, CASE WHEN author_id IS NULL THEN 'no_author' ELSE 'unknown_author' END AS reason "
    "FROM a WHERE author_id IS NULL OR author_id NOT IN (SELECT author_id FROM bronze_authors)")

ORPHAN_PAGE_VIEWS_SQL = (
    "SELECT view_id, article_id, user_id, article_id NOT IN (SELECT article_id FROM bronze_articles) AS "
    "missing_article, coalesce(user_id NOT IN (SELECT user_id FROM bronze_users), false) AS missing_user "
    "FROM page_views WHERE article_id NOT IN (SELECT article_id FROM bronze_articles) "
    "OR (user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM bronze_users))")
_DIM_ROWS = (("bronze_users", "user_id", "user_id, location"),
             ("bronze_authors", "author_id", "author_id, name, department, language_specialization"),
             ("bronze_ads", "ad_id", "ad_id, ad_type, advertiser, format"),
             ("bronze_articles", "article_id || '|' || coalesce(author_id, '')",
              "article_id, author_id, title, category, publish_date, language"))
DIM_KEY_CONFLICTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, {k} AS key_value, count(DISTINCT ({cols})) AS versions, count(*) AS copies "
    f"FROM {t} GROUP BY {k} HAVING count(DISTINCT ({cols})) >= 2" for t, k, cols in _DIM_ROWS)
AD_EVENTS_TO_SILVER_SQL = (
    "SELECT DISTINCT event_id, event_ts, ingested_at, lower(trim(event_type)) AS event_type, ad_id, article_id, "
    "user_id, cost_micros, revenue_micros, click_url FROM ad_events WHERE lower(trim(event_type)) IN "
    "('impression', 'click', 'conversion') AND coalesce(cost_micros, 0) >= 0 AND coalesce(revenue_micros, 0) >= 0")
PAGE_VIEWS_TO_SILVER_SQL = (
    "SELECT * FROM page_views WHERE coalesce(read_time_seconds, 0) >= 0 AND coalesce(scroll_depth, 0) BETWEEN 0 AND 100")

# Columns of the raw tables, for the profile's NULL-cell count in SQL.
_RAW_COLUMNS = {
    "bronze_users": "user_id, location",
    "bronze_authors": "author_id, name, department, language_specialization",
    "bronze_articles": "article_id, author_id, title, category, publish_date, language",
    "bronze_ads": "ad_id, ad_type, advertiser, format",
    "article_updates": "change_id, article_id, author_id, title, category, publish_date, language, updated_at",
    "ad_events": "event_id, event_ts, ingested_at, event_type, ad_id, article_id, user_id, cost_micros, "
                 "revenue_micros, click_url",
    "page_views": "view_id, user_id, article_id, event_ts, ingested_at, device, read_time_seconds, scroll_depth, "
                  "ad_id, clicked_ad, referrer",
}


def _profile_sql(t: str, cols: str) -> str:
    names = [c.strip() for c in cols.split(",")]
    nulls = " + ".join(f"count(*) FILTER (WHERE {c} IS NULL)" for c in names)
    return (f"SELECT '{t}' AS table_name, count(*) AS row_count, count(*) FILTER (WHERE {names[0]} IS NULL) AS "
            f"null_keys, count(DISTINCT {names[0]}) AS distinct_keys, count(*) - (SELECT count(*) FROM "
            f"(SELECT DISTINCT * FROM {t})) AS repeated_rows, CAST({nulls} AS BIGINT) AS null_cells FROM {t}")


VALIDATE_BRONZE_SQL = " UNION ALL ".join(_profile_sql(t, c) for t, c in _RAW_COLUMNS.items())

# Raw tables of the publisher, in profiling order.
BRONZE_TABLES = ("bronze_users", "bronze_authors", "bronze_articles", "bronze_ads", "article_updates",
                 "ad_events", "page_views")


def profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """Row count, NULL and distinct first-column keys, repeated whole rows and NULL cells."""
    key = df.columns[0]
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    null_cells = sum((F.col(c).isNull().cast("bigint") for c in df.columns), F.lit(0))
    rows = per_row.agg(
        F.sum("__n").alias("row_count"),
        F.sum(F.when(F.col(key).isNull(), F.col("__n")).otherwise(0)).alias("null_keys"),
        F.count(F.lit(1)).alias("__distinct_rows"),
        F.sum(null_cells * F.col("__n")).alias("null_cells"),
        F.count_distinct(key).alias("distinct_keys"))
    return rows.select(
        F.lit(table_name).alias("table_name"),
        F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce("null_keys", F.lit(0)).cast("bigint").alias("null_keys"),
        F.col("distinct_keys").cast("bigint").alias("distinct_keys"),
        (F.coalesce("row_count", F.lit(0)) - F.col("__distinct_rows")).cast("bigint").alias("repeated_rows"),
        F.coalesce("null_cells", F.lit(0)).cast("bigint").alias("null_cells"))


def validate_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One profile row per raw table, to check the extracts before silver is built."""
    parts = [profile_table(read_source(spark, tables_dir, t), t) for t in BRONZE_TABLES]
    return reduce(DataFrame.unionByName, parts)


def dim_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business keys whose bronze rows disagree: distinct versions and total copies per key."""
    parts = []
    for spec in DIMENSIONS:
        bronze = read_source(spark, tables_dir, "bronze_" + spec.name.removeprefix("dim_"))
        kv = key_versions(bronze, spec).filter(F.col("versions") >= 2)
        if spec is DIM_ARTICLES:
            key_value = F.concat(F.col("article_id"), F.lit("|"), F.coalesce(F.col("author_id"), F.lit("")))
        else:
            key_value = F.col(spec.key[0])
        parts.append(kv.select(F.lit(spec.name.replace("dim_", "bronze_")).alias("table_name"),
                               key_value.alias("key_value"),
                               F.col("versions").cast("bigint").alias("versions"),
                               F.col("copies").cast("bigint").alias("copies")))
    return reduce(DataFrame.unionByName, parts)


def _present(df: DataFrame, key: str, flag: str) -> DataFrame:
    return df.select(key).distinct().withColumn(flag, F.lit(True))


def orphan_ad_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events whose ad or article is missing from the extracts (keys compared exactly)."""
    events = read_source(spark, tables_dir, "ad_events").select("event_id", "ad_id", "article_id").distinct()
    ads = _present(read_source(spark, tables_dir, "bronze_ads"), "ad_id", "__ad")
    arts = _present(read_source(spark, tables_dir, "bronze_articles"), "article_id", "__art")
    j = lookup(lookup(events, ads, "ad_id", "left"), arts, "article_id", "left")
    out = j.select("event_id", "ad_id", "article_id",
                   F.col("__ad").isNull().alias("missing_ad"), F.col("__art").isNull().alias("missing_article"))
    return out.filter(F.col("missing_ad") | F.col("missing_article"))


def orphan_page_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views whose article, or known reader, is missing from the extracts."""
    views = read_source(spark, tables_dir, "page_views").select("view_id", "article_id", "user_id")
    arts = _present(read_source(spark, tables_dir, "bronze_articles"), "article_id", "__art")
    users = _present(read_source(spark, tables_dir, "bronze_users"), "user_id", "__usr")
    j = lookup(lookup(views, arts, "article_id", "left"), users, "user_id", "left")
    out = j.select("view_id", "article_id", "user_id",
                   F.col("__art").isNull().alias("missing_article"),
                   (F.col("user_id").isNotNull() & F.col("__usr").isNull()).alias("missing_user"))
    return out.filter(F.col("missing_article") | F.col("missing_user"))


def articles_without_author(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles the ad-performance fact drops: their chosen author is NULL or unknown."""
    arts = primary_articles(read_source(spark, tables_dir, "bronze_articles")).select("article_id", "author_id")
    authors = _present(read_source(spark, tables_dir, "bronze_authors"), "author_id", "__auth")
    j = lookup(arts, authors, "author_id", "left").filter(F.col("__auth").isNull())
    return j.select("article_id", "author_id",
                    F.when(F.col("author_id").isNull(), F.lit("no_author")).otherwise(F.lit("unknown_author"))
                    .alias("reason"))


def dedup_ad_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ad-server log with redelivered copies removed: one row per event_id, unchanged."""
    return drop_redelivered(read_source(spark, tables_dir, "ad_events"))


def split_ad_events(ad_events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid events with normalised type, invalid events with a reason), one row per event_id."""
    norm = event_type("event_type")
    negative = ((F.col("cost_micros") < 0) | (F.col("revenue_micros") < 0))
    reason = (F.when(~norm.isin(*EVENT_TYPES) | norm.isNull(), F.lit("unknown_type"))
              .when(F.coalesce(negative, F.lit(False)), F.lit("negative_amount")))
    tagged = drop_redelivered(ad_events).withColumn("reason", reason)
    valid = tagged.filter(F.col("reason").isNull()).withColumn("event_type", norm).drop("reason")
    invalid = tagged.filter(F.col("reason").isNotNull())
    return valid.select(*ad_events.columns), invalid


def ad_events_to_silver_tables(ad_events: DataFrame, wh: Warehouse) -> DataFrame:
    valid, invalid = split_ad_events(ad_events)
    overwrite_table(invalid, wh, "quarantine", "ad_events_rejected")
    return overwrite_table(valid, wh, "silver", "ad_events")


def ad_events_to_silver(spark: SparkSession, tables_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """Silver ad events (normalised type, no copies); unusable rows go to quarantine with a reason."""
    return ad_events_to_silver_tables(read_source(spark, tables_dir, "ad_events"), wh or Warehouse.fresh(spark))


def split_page_views(views: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid views, invalid views with the first failing check as reason)."""
    rt, sc = F.col("read_time_seconds"), F.col("scroll_depth")
    reason = (F.when(rt < 0, F.lit("bad_read_time"))
              .when((sc < 0) | (sc > 100), F.lit("bad_scroll_depth")))
    tagged = views.withColumn("reason", reason)
    return tagged.filter(F.col("reason").isNull()).drop("reason"), tagged.filter(F.col("reason").isNotNull())


def page_views_to_silver(spark: SparkSession, tables_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """Silver page views; views with impossible measures go to quarantine with a reason."""
    wh = wh or Warehouse.fresh(spark)
    valid, invalid = split_page_views(read_source(spark, tables_dir, "page_views"))
    overwrite_table(invalid, wh, "quarantine", "page_views_rejected")
    return overwrite_table(valid, wh, "silver", "page_views")


LATE_LAG_HOURS = 48


def late_events(ad_events: DataFrame, lag_hours: int = LATE_LAG_HOURS) -> DataFrame:
    """Events that reached the log more than ``lag_hours`` after they happened."""
    lag_us = F.unix_micros("ingested_at") - F.unix_micros("event_ts")
    late = ad_events.select("event_id", "event_ts", "ingested_at").distinct().filter(
        lag_us > F.lit(lag_hours * 3_600_000_000))
    return late.select("event_id", "event_ts", "ingested_at", utc_date("event_ts").alias("event_date"),
                       whole_seconds_between("event_ts", "ingested_at").alias("lag_seconds"))


def late_event_quarantine(spark: SparkSession, tables_dir: str, lag_hours: int = LATE_LAG_HOURS, wh: Warehouse | None = None) -> DataFrame:
    """Quarantine table of events that arrived too late for their day's first processing."""
    return overwrite_table(late_events(read_source(spark, tables_dir, "ad_events"), lag_hours),
                           wh or Warehouse.fresh(spark), "quarantine", "late_ad_events")
