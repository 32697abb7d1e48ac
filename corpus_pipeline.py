"""From raw documents to a training mix: filter by quality, keep one of similar texts, remove
benchmark passages, mask secrets, and mix the sources.

Each stage takes the session, the documents its predecessor kept and the folder of raw
tables. :func:`run` writes every stage's result to the shared folder and reads it again.

Stages keep all columns of the documents, also those with names that an operator adds. Null
and empty texts pass each stage unless the quality classifier rejects them. Of rows with equal
texts the one with the smallest id stays; rows that repeat an id share its fate. An empty table
stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.llm import decontaminate, mixing, quality, secrets, similar_texts
from broadsheet.llm.storage import stored
from broadsheet.sources.tables import read_source


def whole_rows(docs: DataFrame) -> DataFrame:
    """``document``, a row with all its columns, and its text: operators can add columns of any name beside them."""
    return docs.select(F.struct("*").alias("document"), "text")


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    labels = read_source(spark, tables_dir, "labels").withColumn("held_out", quality.held_out())
    model = quality.learn(docs.select("doc_id", "text"), labels)
    scored = quality.add_score(whole_rows(docs), model, ["document"])
    return scored.filter(F.col("score") >= quality.ACCEPT).select("document.*")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of equal or similar texts, the document with the smallest id."""
    groups = similar_texts.similar_groups(docs.select("doc_id", "text"))
    return docs.join(groups.filter("id <> component").select(F.col("id").alias("doc_id")), "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that don't largely consist of benchmark passages."""
    found = decontaminate.find_passages(whole_rows(docs), read_source(spark, tables_dir, "benchmark"), ["document"])
    bad = decontaminate.is_contaminated(decontaminate.hit_words(F.col("hits")), F.col("n_words"))
    return found.filter(~bad).select("document.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with every secret in their texts masked and their lengths set anew."""
    masked = secrets.mask_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """How many words the training mix takes from each document, repeats counted."""
    return mixing.mix(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", drop_contaminated),
    ("secret scans", mask_secrets),
    ("mixing sources to target weights", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``."""
    docs = read_source(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
