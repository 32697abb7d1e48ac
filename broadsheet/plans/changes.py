"""Applying the article change feed to the silver article dimension.

A change is a full new version of an article row. Per dimension hash key only the latest
change counts (greatest ``updated_at``, ties to the greatest ``change_id``). Matched rows
take the change's columns and keep their surrogate key; new keys are numbered after the
current maximum in hash-key order; nothing is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.functions.keys import hash_key, hash_key_sql
from broadsheet.functions.timecols import utc_date
from broadsheet.operators.dedup import keep_latest
from broadsheet.operators.dimensions import DIM_ARTICLES, DimensionSpec, build_dimension
from broadsheet.operators.surrogate import assign_surrogate_keys
from broadsheet.operators.upsert import upsert_table
from broadsheet.plans.silver import DIM_ARTICLES_SQL
from broadsheet.sources.tables import overwrite_table, read_source
from broadsheet.warehouse import Warehouse

CHANGE_ORDER = ("updated_at", "change_id")
# Independent DuckDB SQL used to cross-check the Spark plan.
LATEST_ARTICLE_VERSIONS_SQL = (
    "SELECT change_id, article_id, author_id, title, category, publish_date, language, updated_at FROM ("
    "SELECT *, row_number() OVER (PARTITION BY article_id ORDER BY updated_at DESC, change_id DESC) AS rn "
    "FROM article_updates) WHERE rn = 1")
_H_SQL = hash_key_sql("article_id", "author_id")
_ARTICLE_COLS_SQL = "article_id, author_id, title, category, publish_date, language"
UPSERT_DIM_ARTICLES_SQL = (
    f"WITH dim AS ({DIM_ARTICLES_SQL}), ch AS (SELECT *, {_H_SQL} AS h FROM article_updates), "
    f"l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY h ORDER BY updated_at DESC, change_id DESC) "
    f"AS rn FROM ch) WHERE rn = 1), "
    f"upd AS (SELECT l.article_id, l.author_id, l.title, l.category, l.publish_date, l.language, "
    f"l.h AS dim_articles_hash_key, d.dim_articles_sk_id FROM l JOIN dim d ON l.h = d.dim_articles_hash_key), "
    f"ins AS (SELECT {_ARTICLE_COLS_SQL}, h AS dim_articles_hash_key, CAST((SELECT max(dim_articles_sk_id) FROM dim) "
    f"+ row_number() OVER (ORDER BY h) AS BIGINT) AS dim_articles_sk_id FROM l "
    f"WHERE h NOT IN (SELECT dim_articles_hash_key FROM dim)) "
    f"SELECT * FROM dim WHERE dim_articles_hash_key NOT IN (SELECT h FROM l) UNION ALL SELECT * FROM upd "
    f"UNION ALL SELECT * FROM ins")
CHANGE_COLUMNS = ("change_id", "article_id", "author_id", "title", "category", "publish_date", "language",
                  "updated_at")


def latest_versions(changes: DataFrame, keys: tuple[str, ...] = ("article_id",)) -> DataFrame:
    """The newest change per key: greatest updated_at, ties to the greatest change_id."""
    return keep_latest(changes.select(*CHANGE_COLUMNS), list(keys), list(CHANGE_ORDER))


def latest_article_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article change feed collapsed to each article's newest version."""
    return latest_versions(read_source(spark, tables_dir, "article_updates"))


def keyed_changes(changes: DataFrame, spec: DimensionSpec = DIM_ARTICLES) -> DataFrame:
    """Latest change per dimension hash key, with that hash key."""
    hashed = changes.withColumn(spec.hash_col, hash_key(*spec.key))
    return keep_latest(hashed, [spec.hash_col], list(CHANGE_ORDER))


def dimension_batch(dim: DataFrame, latest: DataFrame, spec: DimensionSpec = DIM_ARTICLES,
                    extra: tuple[str, ...] = ()) -> DataFrame:
    """Upsert batch for ``dim``: changed rows with their existing surrogate key, new rows numbered after the max."""
    existing = dim.select(spec.hash_col, spec.sk_col)
    cols = [*spec.columns, spec.hash_col, *extra]
    matched = latest.select(*cols).join(existing, spec.hash_col, "inner")
    start = dim.agg(F.max(spec.sk_col)).first()[0] or 0
    new = assign_surrogate_keys(latest.select(*cols).join(existing, spec.hash_col, "left_anti"), spec.hash_col,
                                spec.sk_col, start_after=int(start))
    return matched.unionByName(new)


def upsert_changes(spark: SparkSession, wh: Warehouse, changes: DataFrame, spec: DimensionSpec = DIM_ARTICLES,
                   table: str | None = None, extra: tuple[str, ...] = ()) -> DataFrame:
    """Apply one batch of changes to the silver dimension table as a keyed upsert."""
    table = table or spec.name
    dim = wh.table(spark, "silver", table)
    batch = dimension_batch(dim, keyed_changes(changes, spec), spec, extra)
    return upsert_table(batch, wh, "silver", table, [spec.hash_col])


def upsert_dim_articles(spark: SparkSession, tables_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """Build the article dimension, then upsert the whole change feed into it."""
    wh = wh or Warehouse.fresh(spark)
    overwrite_table(build_dimension(read_source(spark, tables_dir, "bronze_articles"), DIM_ARTICLES), wh,
                    "silver", DIM_ARTICLES.name)
    out = upsert_changes(spark, wh, read_source(spark, tables_dir, "article_updates"))
    return out.select(*DIM_ARTICLES.columns, DIM_ARTICLES.hash_col, DIM_ARTICLES.sk_col)


def replay_state(dim: DataFrame, changes: DataFrame, spec: DimensionSpec = DIM_ARTICLES) -> DataFrame:
    """The dimension after applying ``changes`` one UTC day at a time, in date order, in one plan.

    Daily keyed upserts in date order leave each key with its overall latest change (a
    later day always holds later ``updated_at`` values), and number each new key after
    the keys of earlier days, in hash order within its first day. Both are computed here
    directly: one aggregation for the latest change and one numbering ordered by (first
    day, hash key). The result equals the state after the last daily upsert.
    """
    hashed = changes.withColumn(spec.hash_col, hash_key(*spec.key)).withColumn("__day", utc_date("updated_at"))
    latest = keep_latest(hashed.drop("__day"), [spec.hash_col], list(CHANGE_ORDER))
    first_day = hashed.groupBy(spec.hash_col).agg(F.min("__day").alias("__first_day"))
    existing = dim.select(spec.hash_col, spec.sk_col)
    cols = [*spec.columns, spec.hash_col, F.col("change_id").alias("last_change_id")]
    changed = latest.select(*cols).join(existing, spec.hash_col, "inner")
    start = dim.agg(F.max(spec.sk_col)).first()[0] or 0
    new = (latest.select(*cols).join(existing, spec.hash_col, "left_anti").join(first_day, spec.hash_col))
    new = assign_surrogate_keys(new, spec.hash_col, spec.sk_col, start_after=int(start), prefix=2,
                                leading=("__first_day",)).drop("__first_day")
    untouched = dim.join(latest.select(spec.hash_col), spec.hash_col, "left_anti").withColumn(
        "last_change_id", F.lit(None).cast("bigint"))
    out_cols = [*spec.columns, spec.hash_col, spec.sk_col, "last_change_id"]
    return untouched.select(*out_cols).unionByName(changed.select(*out_cols)).unionByName(new.select(*out_cols))


def replay_article_changes(spark: SparkSession, tables_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """Replay the change feed day by day onto the article dimension and write the result.

    Output carries ``last_change_id``, the change last applied to each row (NULL if none).
    """
    wh = wh or Warehouse.fresh(spark)
    start = build_dimension(read_source(spark, tables_dir, "bronze_articles"), DIM_ARTICLES)
    state = replay_state(start, read_source(spark, tables_dir, "article_updates"))
    return overwrite_table(state, wh, "silver", "dim_articles_replayed")


def replay_article_changes_daily(spark: SparkSession, dim: DataFrame, changes: DataFrame, wh: Warehouse,
                                 table: str = "dim_articles_replayed") -> DataFrame:
    """Literal form of the replay: one keyed upsert of the table per UTC day, in date order.

    Used to check :func:`replay_state`; it writes the table once per day.
    """
    overwrite_table(dim.withColumn("last_change_id", F.lit(None).cast("bigint")), wh, "silver", table)
    changes = changes.withColumn("__day", utc_date("updated_at"))
    # The day list is one row per calendar day of the feed.
    days = [r[0] for r in changes.select("__day").distinct().orderBy("__day").collect()]
    for day in days:
        todays = changes.filter(F.col("__day") == F.lit(day)).drop("__day").withColumn(
            "last_change_id", F.col("change_id"))
        upsert_changes(spark, wh, todays, table=table, extra=("last_change_id",))
    return wh.table(spark, "silver", table).select(*DIM_ARTICLES.columns, DIM_ARTICLES.hash_col,
                                                   DIM_ARTICLES.sk_col, "last_change_id")
