"""Exact search for the vectors with the highest inner products, block by block.

Vectors are quantised to whole numbers and stored in blocks, each with the largest and the
smallest value of every component. From these follows a bound on the score that any vector of
a block can reach for a query. Each query first scores the blocks with the highest bounds,
which gives it a k-th best score; then it scores only the blocks whose bound reaches that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from broadsheet.llm.storage import stored
from broadsheet.sources.tables import read_source

SCALE = 256
#: Vectors in a block, and queries that are searched together.
BLOCK_ROWS, GROUP_ROWS = 512, 256
#: Blocks that every query scores first.
FIRST_BLOCKS = 2


def usable(vector: Column) -> Column:
    """Whether a vector is there, has components, and all of them are finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & ~F.coalesce(bad, F.lit(True))


def _blocks(vectors: DataFrame, rows: int, name: str) -> DataFrame:
    """Vectors (id, v) packed in blocks of about ``rows``: ids and components as binary, and their ranges.

    Blocks are cut by a hash of the id, by which rows are dealt evenly.
    """
    count = vectors.count()
    parts = max(1, -(-count // rows))
    placed = vectors.withColumn(name, F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"))

    def pack(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("id")
        out = []
        for width, own in frame.groupby(frame["v"].map(len)):
            m = np.stack(own["v"].to_numpy()).astype(np.float64)
            out.append((int(frame[name].iloc[0]), int(width), own["id"].to_numpy(np.int64).tobytes(), m.tobytes(),
                        m.max(0).tobytes(), m.min(0).tobytes()))
        return pd.DataFrame(out, columns=[name, "width", "ids", "data", "high", "low"])

    packed = placed.groupBy(name).applyInPandas(
        pack, f"{name} int, width int, ids binary, data binary, high binary, low binary")
    return stored(packed, f"topk-{name}")


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to smaller ids."""
    if len(scores) > 4 * k:
        edge = np.partition(scores, len(scores) - k)[len(scores) - k]
        near = np.flatnonzero(scores >= edge)
        return near[np.lexsort((ids[near], -scores[near]))[:k]]
    return np.lexsort((ids, -scores))[:k]


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """For each query, the ``k`` other vectors of highest inner product: (query_id, rank, vec_id, score).

    Both tables have an ``id`` and ``v``, an array of whole numbers; only vectors of the
    query's length are compared, and none with the query's own id. Ties go to smaller ids.
    Scores are exact while they stay below 2**53. Empty tables give an empty result; a query
    with fewer candidates than ``k`` has them all.
    """
    blocks = _blocks(vectors, BLOCK_ROWS, "block")
    groups = _blocks(queries, GROUP_ROWS, "grp")

    def bounds(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Upper bounds of the scores of a group's queries in a block."""
        for f in frames:
            out = []
            for r in f.itertuples():
                q = np.frombuffer(r.data).reshape(-1, r.width)
                top = np.maximum(q, 0) @ np.frombuffer(r.high) + np.minimum(q, 0) @ np.frombuffer(r.low)
                out.append(pd.DataFrame({"grp": r.grp, "width": r.width, "block": r.block,
                                         "query_id": np.frombuffer(r.ids, np.int64), "bound": top}))
            yield pd.concat(out) if out else pd.DataFrame({c: [] for c in ("grp", "width", "block", "query_id", "bound")})

    ranges = blocks.select("block", "width", "high", "low")
    pairs = groups.select("grp", "width", "ids", "data").join(ranges, "width")
    bound = stored(pairs.mapInPandas(bounds, "grp int, width int, block int, query_id long, bound double"), "topk-bounds")

    def score(wanted: DataFrame) -> DataFrame:
        """The k best of each query in each of its wanted (query, block) pairs."""
        asked = wanted.groupBy("grp", "width", "block").agg(F.collect_list("query_id").alias("wanted"))

        def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for f in frames:
                found = []
                for r in f.itertuples():
                    own, q = np.frombuffer(r.q_ids, np.int64), np.frombuffer(r.q_data).reshape(-1, r.width)
                    ids, m = np.frombuffer(r.ids, np.int64), np.frombuffer(r.data).reshape(-1, r.width)
                    chosen = np.flatnonzero(np.isin(own, r.wanted))
                    for i, scores in zip(chosen, q[chosen] @ m.T):
                        others = np.flatnonzero(ids != own[i])
                        at = others[_best(ids[others], scores[others], k)]
                        found.append(pd.DataFrame({"query_id": own[i], "vec_id": ids[at], "score": scores[at].astype(np.int64)}))
                yield pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)

        asked = asked.join(groups.select("grp", "width", F.col("ids").alias("q_ids"), F.col("data").alias("q_data")),
                           ["grp", "width"])
        asked = asked.join(blocks.select("block", "width", "ids", "data"), ["block", "width"])
        return asked.mapInPandas(run, "query_id long, vec_id long, score long")

    # Ranks up to a limit are cut in every task before the shuffle, so no query's blocks are gathered.
    place = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("bound"), "block"))
    first = bound.withColumn("place", place).filter(F.col("place") <= FIRST_BLOCKS).drop("place")
    early = stored(score(first), "topk-first")

    def ranked(found: DataFrame) -> DataFrame:
        order = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)

    reached = ranked(early).filter(F.col("rank") == k).select("query_id", F.col("score").alias("kth"))
    late = (bound.join(first.select("query_id", "width", "block"), ["query_id", "width", "block"], "left_anti")
            .join(reached, "query_id", "left").filter("kth is null or bound >= kth"))
    return ranked(early.unionByName(score(late))).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others."""
    table = read_source(spark, tables_dir, "embeddings").filter(usable(F.col("embedding")))
    vectors = table.filter("vec_id is not null").select(F.col("vec_id").alias("id"), F.transform(
        "embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("v"))
    return top_products(vectors, vectors.filter("id % 50 = 0"))
