"""Click propensity: the chance a reader clicks the ad shown on an article page.

A Spark ML logistic regression over the view's own measures and the ad and article
attributes. Training and scoring are distributed; the model itself is a few dozen
coefficients. One view in five is held out and scored, chosen by a hash of ``view_id``
(the ids themselves can share a residue, so ``view_id % 5`` alone may select nothing).
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.functions.text import fold
from broadsheet.operators.dedup import keep_smallest
from broadsheet.operators.dimensions import DIM_ADS
from broadsheet.operators.joins import lookup
from broadsheet.plans.reading import article_attrs
from broadsheet.sources.tables import read_source

CATEGORICAL = ("device", "ad_type", "format", "category", "language")
NUMERIC = ("scroll", "scroll_missing", "read_time", "read_time_missing", "hour")


def click_features(views: DataFrame, ads: DataFrame, articles: DataFrame) -> DataFrame:
    """One feature row per view that carried an ad; ``label`` is clicked_ad."""
    v = views.filter(F.col("ad_id").isNotNull())
    sc, rt = F.col("scroll_depth"), F.col("read_time_seconds")
    v = v.select(
        "view_id", "ad_id", "article_id", F.col("clicked_ad").cast("double").alias("label"),
        F.coalesce(fold("device"), F.lit("none")).alias("device"),
        F.when((sc >= 0) & (sc <= 100), sc / 100.0).otherwise(0.0).alias("scroll"),
        F.when((sc >= 0) & (sc <= 100), 0.0).otherwise(1.0).alias("scroll_missing"),
        F.when(rt >= 0, F.log1p(rt)).otherwise(0.0).alias("read_time"),
        F.when(rt >= 0, 0.0).otherwise(1.0).alias("read_time_missing"),
        (F.hour("event_ts") / 23.0).alias("hour"))
    a = ads.select("ad_id", F.coalesce(fold("ad_type"), F.lit("none")).alias("ad_type"),
                   F.coalesce(fold("format"), F.lit("none")).alias("format"))
    r = articles.select("article_id", F.coalesce(fold("category"), F.lit("none")).alias("category"),
                        F.coalesce(fold("language"), F.lit("none")).alias("language"))
    out = lookup(lookup(v, a, "ad_id", "left"), r, "article_id", "left")
    return out.fillna("none", subset=["ad_type", "format", "category", "language"])


def propensity_pipeline() -> Pipeline:
    idx = StringIndexer(inputCols=list(CATEGORICAL), outputCols=[f"{c}_i" for c in CATEGORICAL], handleInvalid="keep",
                        stringOrderType="alphabetAsc")
    ohe = OneHotEncoder(inputCols=[f"{c}_i" for c in CATEGORICAL], outputCols=[f"{c}_v" for c in CATEGORICAL],
                        handleInvalid="keep")
    vec = VectorAssembler(inputCols=[*NUMERIC, *[f"{c}_v" for c in CATEGORICAL]], outputCol="features")
    lr = LogisticRegression(maxIter=100, regParam=1e-4, elasticNetParam=0.0, standardization=True)
    return Pipeline(stages=[idx, ohe, vec, lr])


def click_propensity_model(spark: SparkSession, tables_dir: str, holdout_mod: int = 5) -> DataFrame:
    """Train on views with an ad outside the holdout and score the held-out ones."""
    ads = keep_smallest(read_source(spark, tables_dir, "bronze_ads").select(*DIM_ADS.columns), DIM_ADS.key,
                        DIM_ADS.tiebreak)
    feats = click_features(read_source(spark, tables_dir, "page_views"), ads, article_attrs(spark, tables_dir))
    is_test = F.pmod(F.xxhash64("view_id"), F.lit(holdout_mod)) == 0
    model = propensity_pipeline().fit(feats.filter(~is_test & F.col("label").isNotNull()))
    scored = model.transform(feats.filter(is_test))
    return scored.select("view_id", vector_to_array("probability")[1].alias("click_probability"))
