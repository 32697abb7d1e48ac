"""Merkle manifests against trees built in plain Python."""

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from broadsheet.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, leaf int"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_leaf(*values):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(leaves, width):
    """The root, and for each leaf the digests before and after it on every level."""
    nodes, places, proofs = list(leaves), list(range(len(leaves))), [[] for _ in leaves]
    while len(nodes) > 1:
        for i, place in enumerate(places):
            start = place // width * width
            run = nodes[start:start + width]
            proofs[i].append(("".join(run[:place - start]), "".join(run[place - start + 1:])))
            places[i] = place // width
        nodes = [digest("".join(nodes[i:i + width])) for i in range(0, len(nodes), width)]
    return nodes[0], proofs


def plain_manifest(rows, width):
    groups = {}
    for r in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, plain_leaf(*r))):
        groups.setdefault(r[3], []).append(plain_leaf(*r))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {name: plain_tree(groups[name], width) for name in names}
    root, further = plain_tree([trees[name][0] for name in names], width)
    return sorted((leaf, trees[name][0], root, tuple(proof + above)) for name, above in zip(names, further)
                  for leaf, proof in zip(groups[name], trees[name][1]))


def rows_of_groups(sizes):
    return [(100 * g + i, f"text {i}\n\n" * (i % 4), "en", name, i, 7) for g, (name, n) in enumerate(sizes) for i in range(n)]


ODD = [(None, "a", None, None, None, 0), (None, None, None, None, None, 0), (5, "é", "fr", "", 1, 0), (5, "é", "fr", "", 1, 0),
       (5, "other", "fr", "", 1, 0), (6, "x" * 100_000, "fr", "é", 1, 0)]


@pytest.mark.parametrize("width", [2, 3, 4])
@pytest.mark.parametrize("rows", [rows_of_groups([("b", 1)]), ODD,
                                  rows_of_groups([(None, 4), ("", 1), ("a", 3), ("é", 28), ("z", 10), ("Z", 2), ("y", 9)])])
def test_manifest_equals_a_plain_tree(spark, rows, width):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    fields = ["doc_id", "text", "lang", "source", "n_chars", "leaf"]
    found = manifest.manifest(docs, manifest.row_digest(*map(F.col, fields)), "doc_id", "source", ["doc_id", "leaf"], width)
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof"]
    got = found.withColumn("again", manifest.fold(F.col("leaf"), F.col("proof"))).collect()
    assert all(r.again == r.root for r in got)
    assert sorted((r.leaf, r.subroot, r.root, tuple(map(tuple, r.proof))) for r in got) == plain_manifest(rows, width)


def test_lost_line_breaks_are_found(spark, tmp_path):
    rows = rows_of_groups([("a", 20), (None, 3)]) + [(900, None, None, "a", None, 0)]
    spark.createDataFrame(rows, SCHEMA).drop("leaf").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in manifest.document_proofs(spark, str(tmp_path)).collect()}
    assert len(got) == len(rows)
    for doc_id, text, lang, source, n_chars, _ in rows:
        changed = "\n" in (text or "") and zlib.crc32(str(doc_id).encode()) % 2 == 0
        assert got[doc_id].verified == (not changed) and got[doc_id].leaf == plain_leaf(doc_id, source, lang, n_chars, text)


def test_empty_table_has_no_manifest(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert manifest.manifest(docs, manifest.row_digest(F.col("text")), "doc_id", "source", ["doc_id"]).collect() == []
