"""Joining documents whose sets of word sequences overlap by a given share (Jaccard similarity).

A document's tokens are its distinct five-word shingles, put in order of how many documents
hold them, rarest first. Two sets that are similar enough share a token among the first few of
both, the prefix. Rare tokens of the prefix are indexed singly. Frequent ones would bring many
documents together that share little else, so they are indexed in pairs: prefixes extended by
k tokens share k + 1, and as frequent tokens are dealt to k classes by hash, two of those fall
in one class. Documents that meet in the index are verified on their whole sets.

Verification asks only what the groups need. First all documents under a key are compared with
one of them; later only documents that still belong to different groups are. A group of
thousands of near copies therefore never makes all its pairs, and yet no link is missed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.llm import words
from broadsheet.llm.components import connected_components
from broadsheet.llm.storage import stored
from broadsheet.sources.tables import read_source

SHINGLE_WORDS = 5
#: Least similarity of a link, in hundredths.
SIMILAR = 75
#: Documents that hold a token beyond which it is frequent.
FREQUENT = 256
#: Tokens are known by this many bits of their hash; the highest choose where they are counted.
TOKEN_BITS = 48
_BASE = np.uint64(0x9E3779B97F4A7C15)


def shingles(chunk: words.Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Row and token of each distinct shingle, sorted by both; a text with fewer words is one shingle."""
    found = words.hash_words(chunk)
    rows = chunk.last - chunk.first
    first = words.first_of_row(found.row, rows)
    n = np.diff(first)
    whole = np.flatnonzero(found.row[SHINGLE_WORDS - 1:] == found.row[:len(found.row) - SHINGLE_WORDS + 1])
    token = found.hash[whole]
    for k in range(1, SHINGLE_WORDS):
        token = token * _BASE + found.hash[whole + k]
    short = np.flatnonzero((n > 0) & (n < SHINGLE_WORDS))
    line = found.hash[first[short]] if len(short) else np.zeros(0, np.uint64)
    for k in range(1, SHINGLE_WORDS - 1):
        more = n[short] > k
        line[more] = line[more] * _BASE + found.hash[first[short][more] + k]
    key = words.mix(np.concatenate([token, line])) >> np.uint64(64 - TOKEN_BITS)
    row = np.concatenate([found.row[whole], short]).astype(np.uint64)
    key = np.unique(row << np.uint64(TOKEN_BITS) | key)
    return (key >> np.uint64(TOKEN_BITS)).astype(np.int64), key & np.uint64((1 << TOKEN_BITS) - 1)


def add_set_size(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """``keep`` columns of ``docs`` with ``n_shingles``, the size of its text's set."""
    def sizes(column: pa.Array) -> list:
        return [pa.array(np.concatenate([np.zeros(0, np.int64), *(
            np.bincount(shingles(c)[0], minlength=c.last - c.first) for c in words.chunks(column))]))]
    return words.add_columns(docs, text, lambda: sizes, [("n_shingles", "bigint")], keep)


def _cuts(values: np.ndarray) -> np.ndarray:
    """Where runs of equal values begin, and the end."""
    starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else []
    return np.append(starts, len(values)).astype(np.int64)


def _pack(tokens: np.ndarray) -> bytes:
    return np.ascontiguousarray(tokens.astype("<u8")).view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _unpack(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // 6, 8), np.uint8)
    out[:, :6] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return out.view("<u8").ravel()


def indexed_sets(docs: DataFrame, key: str, text: str, similar: int, frequent: int) -> DataFrame:
    """Documents with enough tokens that others hold too, and the keys under which they are indexed.

    All tokens are counted where the highest bits of their hash send them, packed in six
    bytes each. A document's set is told from another's only by tokens that both hold, so
    what comes back are these tokens, and only documents that could have a link stay: (id,
    size, shared, digest, tokens, keys, left). Equal sets have equal digests; a set with tokens of
    its own has none.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bits = max(4, parts - 1).bit_length()
    shift = np.uint64(TOKEN_BITS - bits)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for chunk in words.chunks(batch.column(1)):
                row, token = shingles(chunk)
                size = np.bincount(row, minlength=chunk.last - chunk.first)
                order = np.argsort(token >> shift, kind="stable")
                row, token = row[order], token[order]
                share = (token >> shift).astype(np.int32)
                out = []
                cuts = _cuts(share)
                for a, b in zip(cuts, cuts[1:]):
                    runs = _cuts(row[a:b])
                    own = row[a:b][runs[:-1]]
                    out.append((int(share[a]), ids[chunk.first + own].astype("<i8").tobytes(), size[own].astype("<u4").tobytes(),
                                np.diff(runs).astype("<u4").tobytes(), _pack(token[a:b])))
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*out), (pa.int32(), *[pa.binary()] * 4))],
                                                     ["share", "ids", "sizes", "runs", "tokens"])

    def count(group: pd.DataFrame) -> pd.DataFrame:
        ids = np.concatenate([np.frombuffer(x, "<i8") for x in group["ids"]])
        size = np.concatenate([np.frombuffer(x, "<u4") for x in group["sizes"]]).astype(np.int64)
        runs = np.concatenate([np.frombuffer(x, "<u4") for x in group["runs"]])
        token = np.concatenate([_unpack(x) for x in group["tokens"]])
        holder = np.repeat(np.arange(len(ids)), runs)
        if len(np.unique(ids)) < len(ids):  # a document that comes in several rows counts once
            _, one, same = np.unique(ids, return_index=True, return_inverse=True)
            pairs = np.unique(np.column_stack([same[holder].astype(np.uint64), token]), axis=0)
            holder, token = one[pairs[:, 0].astype(np.int64)], pairs[:, 1]
        order = np.argsort(token, kind="stable")
        cuts = _cuts(token[order])
        held = np.zeros(len(token), np.int64)
        held[order] = np.repeat(np.diff(cuts), np.diff(cuts))
        holder, token, held = holder[held > 1], token[held > 1], held[held > 1]
        order = np.lexsort((token, holder))
        holder, token, held = holder[order], token[order], held[order].astype("<u4")
        cuts = _cuts(holder)
        own = holder[cuts[:-1]]
        to = words.mix(ids[own].view(np.uint64)) >> np.uint64(64 - bits)
        out = []
        for k in np.unique(to):
            at = np.flatnonzero(to == k)
            mine = np.isin(holder, own[at])
            out.append((int(k), ids[own[at]].astype("<i8").tobytes(), size[own[at]].astype("<u4").tobytes(),
                        np.diff(cuts)[at].astype("<u4").tobytes(), _pack(token[mine]), held[mine].tobytes()))
        return pd.DataFrame(out, columns=["share", "ids", "sizes", "runs", "tokens", "held"])

    def index(group: pd.DataFrame) -> pd.DataFrame:
        ids, size, runs, held = (np.concatenate([np.frombuffer(x, kind) for x in group[c]])
                                 for c, kind in (("ids", "<i8"), ("sizes", "<u4"), ("runs", "<u4"), ("held", "<u4")))
        token, holder = np.concatenate([_unpack(x) for x in group["tokens"]]), np.repeat(ids, runs)
        order = np.lexsort((token, holder))
        token, held, holder = token[order], held[order], holder[order]
        sizes = pd.Series(size.astype(np.int64)).groupby(ids).max()
        cuts, out = _cuts(holder), []
        for a, b in zip(cuts, cuts[1:]):
            n = int(sizes[holder[a]])
            if 100 * (b - a) >= similar * n:
                packed = _pack(token[a:b])
                out.append((int(holder[a]), n, int(b - a), hashlib.md5(packed).digest() if b - a == n else None, packed,
                            *index_keys(n, token[a:b], held[a:b], similar, frequent)))
        return pd.DataFrame(out, columns=["id", "size", "shared", "digest", "tokens", "keys", "left"])

    dealt = docs.filter(F.col(key).isNotNull()).select(F.col(key).cast("long"), F.col(text).cast("string")).mapInArrow(
        deal, "share int, ids binary, sizes binary, runs binary, tokens binary")
    counted = dealt.groupBy("share").applyInPandas(
        count, "share int, ids binary, sizes binary, runs binary, tokens binary, held binary")
    return counted.groupBy("share").applyInPandas(
        index, "id long, size long, shared long, digest binary, tokens binary, keys array<long>, left array<long>")


def index_keys(size: int, token: np.ndarray, held: np.ndarray, similar: int = SIMILAR, frequent: int = FREQUENT) -> tuple[np.ndarray, np.ndarray]:
    """The keys under which a set is indexed; ``token`` are those that others hold too, with their frequencies.

    With each key comes the most that the set can share with another that it meets there
    first: the tokens from the key's place in the order on, as all before it differ.
    """
    least = -(-similar * size // 100)  # tokens that any similar set shares
    alone = size - len(token)  # these come first in the order
    order = np.lexsort((token, held))
    token, rare = token[order], held[order] <= frequent
    prefix = size - least + 1 - alone
    if prefix <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    keys = [words.mix(token[:prefix][rare[:prefix]])]
    left = [len(token) - np.flatnonzero(rare[:prefix])]
    if not rare[:prefix].all() and size > 1:
        # Sets that can be similar lie in one band of sizes or in neighbouring ones.
        ratio = 100 / similar * 1.005
        band = int(np.log(size) / np.log(ratio))
        for b in (band, band - 1):
            classes = max(1, int(ratio ** b * (100 - similar) / 100))
            most = token[:prefix + classes][~rare[:prefix + classes]]
            kind = most % np.uint64(classes)
            order = np.argsort(kind, kind="stable")
            most, kind = most[order], kind[order]
            for gap in range(1, len(most)):
                same = np.flatnonzero(kind[gap:] == kind[:-gap])
                if not len(same):
                    break
                low, high = np.minimum(most[same], most[same + gap]), np.maximum(most[same], most[same + gap])
                keys.append(words.mix(low * _BASE + high + np.uint64(b + 1000)))
                left.append(np.full(len(same), np.count_nonzero(~rare)))
    return np.concatenate(keys).view(np.int64), np.concatenate(left)


def _could_link(entries: DataFrame, similar: int) -> DataFrame:
    """``entries`` of the index without documents that can't be similar to one of another group under their key.

    The fewer tokens a document has left to share from the key on, the smaller its partner
    must be.
    """
    least = (entries.groupBy("key").agg(F.min("size").alias("least"), F.min("group").alias("low"), F.max("group").alias("high"))
             .filter("low < high").drop("low", "high"))
    return entries.join(least, "key").filter((F.col("left") * 100 >= F.col("size") * similar) & ((F.col("least") <= F.col("left")) | (
        F.col("left") * 100 >= (F.col("size") + F.col("least") - F.col("left")) * similar))).drop("least")


def _linked(pairs: DataFrame, sets: DataFrame, similar: int) -> DataFrame:
    """Those of the pairs (a, b) whose sets are similar enough."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            keep = []
            for x, y, m, n in zip(f["x"], f["y"], f["m"], f["n"]):
                one, two = _unpack(x), _unpack(y)
                at = np.minimum(np.searchsorted(two, one), len(two) - 1)
                both = int((two[at] == one).sum())
                keep.append(100 * both >= similar * (m + n - both))
            yield f.loc[np.array(keep, bool), ["a", "b"]]
    one = sets.select(F.col("id").alias("a"), F.col("size").alias("m"), F.col("tokens").alias("x"))
    two = sets.select(F.col("id").alias("b"), F.col("size").alias("n"), F.col("tokens").alias("y"))
    near = pairs.join(two, "b").join(one, "a").filter(F.least("m", "n") * 100 >= F.greatest("m", "n") * similar)
    return near.mapInPandas(run, "a long, b long")


def similar_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", similar: int = SIMILAR,
                   frequent: int = FREQUENT) -> DataFrame:
    """(``id``, ``component``) for documents that have an equal or a similar one, linked directly or through others.

    ``component`` is the group's smallest id. Documents without a link, without words or
    with a null key are left out. Rows of one key are one document.
    """
    found = stored(indexed_sets(docs, key, text, similar, frequent), "shared-tokens")
    equal = found.filter("digest is not null").groupBy("digest", "size").agg(F.min("id").alias("one"), F.count("*").alias("n"))
    equal = stored(found.filter("digest is not null").join(equal.filter("n > 1"), ["digest", "size"]).select("id", "one"), "equal-sets")
    sets = found.join(equal.filter("id <> one").select("id"), "id", "left_anti")

    entries = sets.select("id", "size", "shared", F.explode(F.arrays_zip("keys", "left")).alias("k"))
    entries = entries.select("id", "size", "shared", F.col("k.keys").alias("key"), F.col("k.left").alias("left"), F.col("id").alias("group"))
    entries = stored(_could_link(entries, similar), "index")
    links = None
    for step in range(3):
        if links is None:
            now = entries
        else:
            groups = connected_components(links)
            now = entries.join(groups, "id", "left").withColumn("group", F.coalesce("component", "id")).drop("component")
            now = stored(_could_link(now, similar), "open-index")
        if step < 2:
            # Every document under a key against one: first the one with the fewest tokens of its
            # own, which is nearest to what the others have in common, then random ones.
            rank = F.col("size") - F.col("shared") if step == 0 else F.xxhash64("id", F.col("key") % 16)
            lead = now.groupBy("key").agg(F.min(F.struct(rank.alias("r"), "id", "group")).alias("lead"))
            pairs = now.join(lead, "key").filter(F.col("group") != F.col("lead.group")).select(
                F.least("id", "lead.id").alias("a"), F.greatest("id", "lead.id").alias("b")).distinct()
        else:
            # What is left: documents outside the largest group under a key against all of other groups.
            sizes = now.groupBy("key", "group").agg(F.count("*").alias("n"))
            most = sizes.groupBy("key").agg(F.max(F.struct("n", "group")).alias("most")).select("key", F.col("most.group").alias("most"))
            rest = now.join(most, "key").filter("group <> most").select(
                "key", F.col("id").alias("other"), F.col("group").alias("apart"), F.col("size").alias("n"), F.col("left").alias("s"))
            both = F.least("left", "s", "size", "n")
            possible = both * 100 >= (F.col("size") + F.col("n") - both) * similar
            pairs = now.join(rest, (now["key"] == rest["key"]) & (now["group"] != rest["apart"]) & possible).select(
                F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()
        new = stored(_linked(pairs, sets, similar), "links")
        links = new if links is None else links.unionByName(new)
    links = links.unionByName(equal.filter("id <> one").select(F.col("id").alias("a"), F.col("one").alias("b")))
    return connected_components(links)


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the size of its set of shingles, and the smallest id among documents it is linked with."""
    docs = read_source(spark, tables_dir, "documents").select("doc_id", "text")
    groups = similar_groups(docs)
    return (add_set_size(docs, ["doc_id"]).join(groups, F.col("doc_id") == F.col("id"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))
