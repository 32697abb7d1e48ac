"""What readers read together, and whether they come back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from broadsheet.operators.sessions import label_sessions
from broadsheet.plans.reading import BOT_READER_DETECTION_SQL, bot_reader_detection
from broadsheet.sources.tables import read_source

#: Visits with more distinct articles than this are not paired article by article.
PAIRED_ARTICLES = 100
#: 1970-01-01 was a Thursday: so many days after a Monday.
EPOCH_WEEKDAY = 3
MICROS_PER_WEEK = 7 * 86_400_000_000

# Independent DuckDB SQL used to cross-check the Spark plans.
RELATED_ARTICLES_SQL = (
    f"WITH b AS ({BOT_READER_DETECTION_SQL}), v AS (SELECT *, lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts, view_id) AS p "
    "FROM page_views WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM b)), "
    "f AS (SELECT *, sum(CASE WHEN p IS NULL OR epoch_us(event_ts) - epoch_us(p) > 1800000000 THEN 1 ELSE 0 END) "
    "OVER (PARTITION BY user_id ORDER BY event_ts, view_id ROWS UNBOUNDED PRECEDING) AS s FROM v), "
    "d AS (SELECT DISTINCT user_id, s, article_id FROM f), "
    "c AS (SELECT x.article_id, y.article_id AS related_article_id, count(*) AS shared_sessions FROM d x JOIN d y "
    "ON x.user_id = y.user_id AND x.s = y.s AND x.article_id <> y.article_id GROUP BY ALL), "
    "r AS (SELECT article_id, CAST(row_number() OVER (PARTITION BY article_id ORDER BY shared_sessions DESC, related_article_id) AS INTEGER) "
    "AS rank, related_article_id, shared_sessions FROM c) SELECT * FROM r WHERE rank <= 10")
READER_RECOMMENDATIONS_SQL = (
    f"WITH rel AS ({RELATED_ARTICLES_SQL}), b AS ({BOT_READER_DETECTION_SQL}), "
    "k AS (SELECT DISTINCT user_id, article_id FROM page_views WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM b)), "
    "c AS (SELECT k.user_id, related_article_id AS article_id, CAST(sum(shared_sessions) AS BIGINT) AS score FROM k JOIN rel USING (article_id) "
    "WHERE NOT EXISTS (SELECT 1 FROM k o WHERE o.user_id = k.user_id AND o.article_id = rel.related_article_id) GROUP BY ALL), "
    "r AS (SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, article_id) AS INTEGER) AS rank, article_id, score "
    "FROM c) SELECT * FROM r WHERE rank <= 10")
READER_RETENTION_COHORTS_SQL = (
    "WITH w AS (SELECT DISTINCT user_id, CAST(date_trunc('week', event_ts) AS DATE) AS week FROM page_views WHERE user_id IS NOT NULL), "
    "f AS (SELECT user_id, min(week) AS cohort_week FROM w GROUP BY user_id), "
    "n AS (SELECT cohort_week, count(*) AS cohort_readers FROM f GROUP BY ALL) "
    "SELECT cohort_week, CAST(datediff('day', cohort_week, week) // 7 AS INTEGER) AS weeks_later, cohort_readers, count(*) AS active_readers, "
    "count(*) / cohort_readers AS retention FROM w JOIN f USING (user_id) JOIN n USING (cohort_week) GROUP BY cohort_week, week, cohort_readers")


def top_k(rows: DataFrame, key: str, score: str, item: str, k: int) -> DataFrame:
    """The ``k`` rows of each ``key`` with the highest ``score`` (ties by ``item``), with their ``rank``."""
    rank = F.row_number().over(Window.partitionBy(key).orderBy(F.desc(score), item))
    return rows.withColumn("rank", rank).filter(F.col("rank") <= k)


def human_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views of known readers without those that look automated."""
    views = read_source(spark, tables_dir, "page_views").filter("user_id is not null").select("user_id", "article_id", "event_ts")
    return views.join(bot_reader_detection(spark, tables_dir).select("user_id"), "user_id", "left_anti")


def shared_visits(read: DataFrame, k: int, paired: int = PAIRED_ARTICLES) -> DataFrame:
    """For each article the ``k`` articles that share most visits with it: (article_id, related_article_id, shared_sessions, rank).

    ``read`` has one row for each ``visit`` and ``article_id``. Pairs are counted in visits of up
    to ``paired`` articles. In the few longer ones, articles that occur in the same long visits
    form a class: all pairs between two classes share equally many long visits, so only the first
    ``k`` + 1 articles of a class can be among an article's ``k``, apart from pairs that were counted.
    """
    sizes = read.groupBy("visit").count()
    short = read.join(sizes.filter(F.col("count") <= paired).select("visit"), "visit")
    other = short.select("visit", F.col("article_id").alias("related_article_id"))
    counted = (short.join(other, "visit").filter("article_id <> related_article_id")
               .groupBy("article_id", "related_article_id").agg(F.count("*").alias("short")))

    long = read.join(sizes.filter(F.col("count") > paired).select("visit"), "visit")
    members = long.groupBy("article_id").agg(F.sort_array(F.collect_list("visit")).alias("visits"))
    classes = members.select("visits").distinct().select("visits", F.explode("visits").alias("visit"))
    met = classes.join(classes.select("visit", F.col("visits").alias("related_visits")), "visit").select("visits", "related_visits").distinct()
    in_class = F.row_number().over(Window.partitionBy("visits").orderBy("article_id"))
    first = members.withColumn("n", in_class).filter(F.col("n") <= k + 1)
    first = first.select(F.col("visits").alias("related_visits"), F.col("article_id").alias("related_article_id"))
    likely = (members.join(met, "visits").join(first, "related_visits").filter("article_id <> related_article_id")
              .select("article_id", "related_article_id"))

    of_other = members.select(F.col("article_id").alias("related_article_id"), F.col("visits").alias("related_visits"))
    both = F.coalesce(F.size(F.array_intersect("visits", "related_visits")), F.lit(0))
    pairs = (counted.join(likely, ["article_id", "related_article_id"], "full").join(members, "article_id", "left")
             .join(of_other, "related_article_id", "left")
             .withColumn("shared_sessions", (F.coalesce("short", F.lit(0)) + F.greatest(both, F.lit(0))).cast("long")))
    return top_k(pairs, "article_id", "shared_sessions", "related_article_id", k).select(
        "article_id", "rank", "related_article_id", "shared_sessions")


def related_articles(spark: SparkSession, tables_dir: str, k: int = 10, paired: int = PAIRED_ARTICLES) -> DataFrame:
    """For each article the ``k`` articles most often read in the same visit."""
    visits = label_sessions(human_views(spark, tables_dir))
    return shared_visits(visits.select(F.struct("user_id", "session_start").alias("visit"), "article_id").distinct(), k, paired)


def reader_recommendations(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For each reader ``k`` unread articles that are related to those the reader knows."""
    known = human_views(spark, tables_dir).select("user_id", "article_id").distinct()
    scores = (known.join(related_articles(spark, tables_dir), "article_id")
              .groupBy("user_id", F.col("related_article_id").alias("article_id")).agg(F.sum("shared_sessions").alias("score")))
    unread = scores.join(known, ["user_id", "article_id"], "left_anti")
    return top_k(unread, "user_id", "score", "article_id", k).select("user_id", "rank", "article_id", "score")


def week_number(ts: Column | str) -> Column:
    """Weeks from Monday to Sunday (UTC), counted from the one of 1970-01-01."""
    return F.floor((F.unix_micros(ts) + EPOCH_WEEKDAY * MICROS_PER_WEEK // 7) / MICROS_PER_WEEK)


def reader_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many readers come back in the weeks after their first visit, by week of first visit.

    A reader's active weeks are bits of 64-week numbers, which merge on the way to the shuffle.
    Readers with the same weeks are then counted together.
    """
    week = week_number("event_ts")
    views = read_source(spark, tables_dir, "page_views").filter("user_id is not null").select("user_id", week.alias("week"))
    bits = views.groupBy("user_id", F.floor(F.col("week") / 64).alias("block")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(pmod(week, 64) as int))")).alias("bits"))
    alike = (bits.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("block", "bits"))).alias("blocks"))
             .groupBy("blocks").agg(F.count("*").alias("readers")))
    weeks = F.expr("flatten(transform(blocks, b -> transform(filter(sequence(0, 63), i -> (shiftrightunsigned(b.bits, i) & 1) = 1), "
                   "i -> b.block * 64 + i)))")
    active = alike.select("readers", weeks.alias("weeks")).withColumn("first", F.array_min("weeks"))
    later = active.select("first", F.explode("weeks").alias("week"), "readers").groupBy("first", "week").agg(
        F.sum("readers").alias("active_readers"))
    cohorts = active.groupBy("first").agg(F.sum("readers").alias("cohort_readers"))
    return later.join(cohorts, "first").select(
        F.date_from_unix_date((F.col("first") * 7 - EPOCH_WEEKDAY).cast("int")).alias("cohort_week"),
        (F.col("week") - F.col("first")).cast("int").alias("weeks_later"), "cohort_readers", "active_readers",
        (F.col("active_readers") / F.col("cohort_readers")).alias("retention"))
