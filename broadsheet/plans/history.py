"""Article versions with their periods of validity, and reports on articles as they stood."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from broadsheet.functions.timecols import utc_date
from broadsheet.operators.asof import as_of_join
from broadsheet.operators.dedup import keep_latest, keep_smallest
from broadsheet.sources.tables import overwrite_table, read_source
from broadsheet.warehouse import Warehouse

ATTRIBUTES = ("author_id", "title", "category", "publish_date", "language")
HISTORY_COLUMNS = ("article_id", "change_id", *ATTRIBUTES, "valid_from", "valid_to", "is_current")
# Independent DuckDB SQL used to cross-check the Spark plans.
DIM_ARTICLES_HISTORY_SQL = (
    "WITH base AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY article_id ORDER BY author_id NULLS LAST, title NULLS LAST, "
    "category NULLS LAST, publish_date NULLS LAST, language NULLS LAST) AS n FROM bronze_articles) WHERE n = 1), "
    "changes AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY article_id, updated_at ORDER BY change_id DESC) AS n "
    "FROM article_updates) WHERE n = 1), "
    "v AS (SELECT article_id, CAST(NULL AS BIGINT) AS change_id, author_id, title, category, publish_date, language, "
    "CAST(NULL AS TIMESTAMP) AS valid_from FROM base UNION ALL SELECT article_id, change_id, author_id, title, category, publish_date, "
    "language, updated_at FROM changes) "
    "SELECT *, lead(valid_from) OVER w AS valid_to, lead(valid_from) OVER w IS NULL AS is_current FROM v "
    "WINDOW w AS (PARTITION BY article_id ORDER BY valid_from NULLS FIRST)")
ENGAGEMENT_AT_ARTICLE_VERSION_SQL = (
    f"WITH h AS ({DIM_ARTICLES_HISTORY_SQL}) SELECT p.view_id, p.article_id, p.event_ts, p.read_time_seconds, p.scroll_depth, h.change_id, "
    "h.author_id, h.category, h.publish_date, h.language FROM page_views p LEFT JOIN h ON p.article_id = h.article_id "
    "AND (h.valid_from IS NULL OR h.valid_from <= p.event_ts) AND (h.valid_to IS NULL OR h.valid_to > p.event_ts)")


def article_versions(articles: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of every article with ``valid_from``; the version of the extract has none and is the first.

    Of an article's rows in the extract the one with the lowest author counts, of changes with
    the same time the one with the greatest ``change_id``.
    """
    first = keep_smallest(articles.select("article_id", *ATTRIBUTES), ["article_id"], ATTRIBUTES)
    later = keep_latest(changes.select("article_id", "updated_at", "change_id", *ATTRIBUTES), ["article_id", "updated_at"], ["change_id"])
    return later.withColumnRenamed("updated_at", "valid_from").unionByName(first, allowMissingColumns=True)


def with_periods(versions: DataFrame) -> DataFrame:
    """``versions`` with ``valid_to``, when the article's next version begins, and ``is_current``.

    Versions are chained within days first and the days then within articles, so an article
    with very many changes does not pass through one task.
    """
    v = versions.withColumn("day", F.coalesce(utc_date("valid_from"), F.lit("0001-01-01").cast("date")))
    in_day = F.lead("valid_from").over(Window.partitionBy("article_id", "day").orderBy("valid_from"))
    days = v.groupBy("article_id", "day").agg(F.min("valid_from").alias("begins"))
    next_day = F.lead("begins").over(Window.partitionBy("article_id").orderBy("day"))
    days = days.select("article_id", "day", next_day.alias("next_day"))
    chained = v.withColumn("in_day", in_day).join(days, ["article_id", "day"]).withColumn("valid_to", F.coalesce("in_day", "next_day"))
    return chained.withColumn("is_current", F.col("valid_to").isNull()).select(*HISTORY_COLUMNS)


def build_dim_articles_history(spark: SparkSession, tables_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """Article dimension that keeps every version with its period of validity."""
    wh = wh or Warehouse.fresh(spark)
    versions = article_versions(read_source(spark, tables_dir, "bronze_articles"), read_source(spark, tables_dir, "article_updates"))
    return overwrite_table(with_periods(versions), wh, "silver", "dim_articles_history")


def engagement_at_article_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page view with its article's author and section as they stood when it was read."""
    versions = article_versions(read_source(spark, tables_dir, "bronze_articles"), read_source(spark, tables_dir, "article_updates"))
    views = read_source(spark, tables_dir, "page_views").select("view_id", "article_id", "event_ts", "read_time_seconds", "scroll_depth")
    return as_of_join(views, versions, "article_id", "event_ts", "valid_from",
                      ("change_id", "author_id", "category", "publish_date", "language"))
