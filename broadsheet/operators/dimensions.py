"""Silver dimensions: one row per business key, with a hash key and a surrogate key.

A :class:`DimensionSpec` names the dimension, its business key and the attribute order
that decides which bronze row survives when a key repeats. ``build_dimension`` is the
same chain for every dimension: keep the smallest row per key, hash the key, number the
rows in hash order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.keys import hash_key
from broadsheet.operators.dedup import keep_smallest
from broadsheet.operators.surrogate import assign_surrogate_keys


@dataclass(frozen=True)
class DimensionSpec:
    """A silver dimension: table name, business key and tie-break attribute order."""

    name: str
    key: tuple[str, ...]
    tiebreak: tuple[str, ...]

    @property
    def hash_col(self) -> str:
        return f"{self.name}_hash_key"

    @property
    def sk_col(self) -> str:
        return f"{self.name}_sk_id"

    @property
    def columns(self) -> tuple[str, ...]:
        return self.key + self.tiebreak


DIM_ADS = DimensionSpec("dim_ads", ("ad_id",), ("ad_type", "advertiser", "format"))
DIM_AUTHORS = DimensionSpec("dim_authors", ("author_id",), ("name", "department", "language_specialization"))
DIM_USERS = DimensionSpec("dim_users", ("user_id",), ("location",))
DIM_ARTICLES = DimensionSpec("dim_articles", ("article_id", "author_id"),
                             ("title", "category", "publish_date", "language"))

# Build order of the silver layer.
DIMENSIONS = (DIM_ADS, DIM_AUTHORS, DIM_USERS, DIM_ARTICLES)
BY_NAME = {d.name: d for d in DIMENSIONS}


def build_dimension(bronze: DataFrame, spec: DimensionSpec) -> DataFrame:
    """One row per business key with ``<name>_hash_key`` and dense ``<name>_sk_id``.

    Values are kept as stored: keys that differ only in case or spaces stay distinct,
    and a NULL key part is a value of its own.
    """
    rows = keep_smallest(bronze.select(*spec.columns), spec.key, spec.tiebreak)
    hashed = rows.withColumn(spec.hash_col, hash_key(*spec.key))
    return assign_surrogate_keys(hashed, spec.hash_col, spec.sk_col)


def article_per_id(dim_articles: DataFrame) -> DataFrame:
    """Each article once, with its lowest author_id (NULLs last) and that row's columns."""
    return keep_smallest(dim_articles, ["article_id"], ["author_id"])


def primary_articles(bronze_articles: DataFrame) -> DataFrame:
    """Bronze articles reduced to one (article_id, author_id) per article, lowest author first.

    This is the article's row in the article dimension that facts attach to.
    """
    return article_per_id(keep_smallest(bronze_articles.select(*DIM_ARTICLES.columns), DIM_ARTICLES.key,
                                        DIM_ARTICLES.tiebreak))


def key_versions(bronze: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Per business key: distinct whole rows (versions) and total rows (copies)."""
    return bronze.groupBy(*spec.key).agg(
        F.count_distinct(F.struct(*[F.col(c) for c in bronze.columns])).alias("versions"),
        F.count(F.lit(1)).alias("copies"))
