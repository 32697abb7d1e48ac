"""A Merkle manifest of a dataset: digests of rows, of groups of rows, and of the whole, with a proof for each row.

Rows of a group form the leaves of a tree, in the order of their key. On every level, runs of
``width`` consecutive nodes become their common digest until one node is left, the group's
root; the groups' roots form a further tree in the same way. A row's proof holds the other
nodes of its run on each level, so whoever has the dataset's root can check one row without
reading the rest.

A level is built by joining nodes with themselves: each node computes where the first node of
its run stands, and that node's row takes in the digests of the others and emits the parent.
Rows are numbered by ranges of the sorted table, so no group passes through one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from broadsheet.llm.storage import stored
from broadsheet.sources.tables import read_source

NO_SIBLINGS = "array<struct<before:string,after:string>>"


def combined(*digests: Column) -> Column:
    """The digest of digests, which are concatenated as hex text."""
    return F.sha2(F.concat(*digests), 256)


def row_digest(*values: Column) -> Column:
    """The digest of a row: each value as text behind its number of bytes, ``-`` for null."""
    texts = [value.cast("string") for value in values]
    return combined(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def numbered(rows: DataFrame, tree: str, *order: str) -> DataFrame:
    """``rows`` with ``place``, their number from 0 in their tree, and ``nodes``, how many the tree has.

    The table is sorted in ranges. A row's number is its line in its range, less the first line of
    its tree there, plus the tree's rows in earlier ranges.
    """
    lines = stored(rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
                   .withColumn("line", F.monotonically_increasing_id()), "manifest-lines")
    lines = lines.withColumn("range", F.shiftright("line", 33))
    parts = lines.groupBy(tree, "range").agg(F.min("line").alias("first"), F.count("*").alias("n"))
    whole = W.partitionBy(tree)
    earlier = whole.orderBy("range").rowsBetween(W.unboundedPreceding, -1)
    parts = parts.select(tree, "range", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
                         F.sum("n").over(whole).alias("nodes"))
    return stored(lines.join(parts, [tree, "range"]).withColumn("place", F.col("line") + F.col("shift"))
                  .drop("line", "range", "shift"), "manifest-leaves")


def run_start(width: int, slot: int) -> Column:
    """Where the first node of its run stands, from the place of the node in this slot."""
    return F.col("place").bitwiseXOR(F.lit(slot)) if width == 2 else F.col("place") - slot


def grow(leaves: DataFrame, width: int) -> list[DataFrame]:
    """All levels of trees from their leaves (``tree``, ``place``, ``nodes``, ``digest``) to the last root.

    Parents also hold the digests of their run as ``children``.
    """
    levels = [leaves]
    most = leaves.agg(F.max("nodes")).first()[0] or 0
    while most > 1:
        nodes = levels[-1].filter("nodes > 1").select("tree", "place", "nodes", "digest")
        slot = F.col("place") % width
        runs = nodes.filter(slot == 0).withColumnRenamed("digest", "digest0")
        for k in range(1, width):
            sibling = nodes.filter(slot == k).select("tree", run_start(width, k).alias("place"), F.col("digest").alias(f"digest{k}"))
            runs = runs.join(sibling, ["tree", "place"], "left")
        children = F.array_compact(F.array(*(f"digest{k}" for k in range(width))))
        levels.append(stored(runs.select(
            "tree", F.floor(F.col("place") / width).alias("place"), F.ceil(F.col("nodes") / width).alias("nodes"),
            children.alias("children")).withColumn("digest", combined(F.array_join("children", ""))), "manifest-level"))
        most = -(-most // width)
    return levels


def with_proofs(levels: list[DataFrame], width: int) -> DataFrame:
    """The leaves with ``proof``: for each level up to their tree's root, the digests before and after in the run."""
    above = None
    for level in reversed(levels):
        if above is None:
            found = level.withColumn("proof", F.array().cast(NO_SIBLINGS))
        else:
            slot = (F.col("place") % width).cast("int")
            siblings = F.struct(F.array_join(F.slice("run", F.lit(1), slot), "").alias("before"),
                                F.array_join(F.slice("run", slot + 2, F.lit(width)), "").alias("after"))
            found = (level.withColumn("parent", F.floor(F.col("place") / width)).join(above, ["tree", "parent"], "left")
                     .withColumn("proof", F.coalesce(F.concat(F.array(siblings), "further"), F.array().cast(NO_SIBLINGS)))
                     .drop("parent", "run", "further"))
        if level is not levels[0]:
            above = found.select("tree", F.col("place").alias("parent"), F.col("children").alias("run"), F.col("proof").alias("further"))
    return found


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, leaf, lambda node, run: combined(run["before"], node, run["after"]))


def manifest(rows: DataFrame, digest: Column, key: str, group: str, keep: list[str], width: int = 3) -> DataFrame:
    """``keep`` columns of ``rows`` with ``leaf``, ``subroot``, ``root`` and ``proof``.

    ``digest`` is computed from a row's columns. Leaves of a group stand in the order of
    ``key``, null first, rows with equal keys in the order of their digests. Groups stand in
    bytewise order, null first, and null is a group of its own, apart from the empty string.
    Equal rows are leaves of their own. An empty table has no rows here either. Kept columns
    with the names of new ones are replaced.
    """
    keep = [c for c in keep if c not in ("leaf", "subroot", "root", "proof")]
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(tree.alias("tree"), F.col(key).alias("key"), digest.alias("digest"),
                         *(F.col(f"`{c}`").alias(f"kept{i}") for i, c in enumerate(keep)))
    levels = grow(numbered(leaves, "tree", "key", "digest"), width)
    tops = levels[0].filter("nodes = 1").select("tree", "digest")
    for level in levels[1:]:
        tops = tops.unionByName(level.filter("nodes = 1").select("tree", "digest"))
    tops = tops.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    upper = grow(numbered(tops, "tree", "name"), width)
    root = upper[-1].select("digest").first()
    groups = stored(with_proofs(upper, width).select(
        F.col("name").alias("tree"), F.col("digest").alias("subroot"), F.col("proof").alias("further")), "manifest-groups")
    return with_proofs(levels, width).join(groups, "tree").select(
        *(F.col(f"kept{i}").alias(c) for i, c in enumerate(keep)), F.col("digest").alias("leaf"), "subroot",
        F.lit(root and root[0]).cast("string").alias("root"), F.concat("proof", "further").alias("proof"))


def document_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its digests and proof, and whether a copy in which line breaks may have been lost still passes.

    Copies with an even checksum of their id are taken without the line breaks of their text,
    which shows that the proof finds such a change.
    """
    docs = read_source(spark, tables_dir, "documents")
    lost = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    copy = F.when(lost, F.translate("text", "\n", "")).otherwise(F.col("text"))
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    docs = docs.withColumn("copy", row_digest(*fields, copy))
    found = manifest(docs, row_digest(*fields, F.col("text")), "doc_id", "source", ["doc_id", "copy"])
    siblings = F.transform("proof", lambda run: F.concat(run["before"], run["after"]))
    return found.select("doc_id", "leaf", "subroot", "root", combined(F.array_join(siblings, "")).alias("proof_sha256"),
                        fold(F.col("copy"), F.col("proof")).alias("folded_root")).withColumn(
                            "verified", F.col("folded_root") == F.col("root"))
