"""Byte-level BPE encoding and decoding of documents.

Texts are split into pre-tokens (words with the blank before them, numbers, signs, white
space). Each distinct one is encoded once for all documents:

1. Cut the documents into blocks. A block lists its distinct pre-tokens and keeps those of
   its texts, in text order, as numbers in that list.
2. Explode the lists by hash, with positions, and shuffle them: equal pre-tokens of all blocks
   meet in one group, which encodes each of them once.
3. Join the ids back by block and put them in the place of the numbers.

Only the lists are shuffled, and a frequent pre-token once for each block. The blocks lie in
buckets by their number, so the join reads them where they are.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from broadsheet.llm import words
from broadsheet.llm.storage import stored_in_buckets
from broadsheet.sources.tables import read_source

#: What the vocabulary's merges never cross; each match is a pre-token.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of text in a block, and characters of a text that are split at once.
BLOCK_BYTES, SLICE = 8 << 20, 1 << 18
#: Bytes of text for each group that encodes pre-tokens, and for each bucket of blocks.
GROUP_BYTES, BUCKET_BYTES = 8 << 20, 32 << 20


def read_ranks(tokenizer_dir: str | None = None, file: str = "byte_bpe_multi_50k.tiktoken") -> dict[bytes, int]:
    """The byte strings of a vocabulary file with their ids, which are also the ranks of the merges."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], file), "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


def _members(kind: str) -> str:
    """The characters of a Unicode class as ranges for a pattern, by the tables of the tokenizer library itself."""
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    single = {bytes([b]): b for b in range(256)}
    found = bytes(tiktoken.Encoding("class", pat_str=kind, mergeable_ranks=single, special_tokens={}).encode_ordinary(every))
    codes = np.frombuffer(found.decode().encode("utf-32-le"), np.uint32)
    first = np.flatnonzero(np.diff(codes, prepend=codes[0] - 2) != 1)
    last = np.append(first[1:], len(codes)) - 1
    return "".join(rf"\U{a:08x}-\U{b:08x}" for a, b in zip(codes[first], codes[last]))


def split_pattern() -> str:
    """:data:`PATTERN` with its classes written out: those of the standard library are of another Unicode version."""
    pattern = PATTERN.replace(r"(?!\S)", r"(?![^\s])")
    for kind in (r"\p{L}", r"\p{N}", r"\s"):
        inner = _members(kind)
        pattern = re.sub(rf"(\[[^\]]*){re.escape(kind)}", lambda m: m[1] + inner, pattern)
        pattern = pattern.replace(kind, f"[{inner}]")
    return pattern


def pre_tokens(text: str, pattern: str, size: int = SLICE) -> Iterator[list[str]]:
    """The pre-tokens of a text in order, some at a time.

    A long text is split slice by slice. The last two matches of a slice may depend on what
    follows it, so the next slice begins with them.
    """
    find, start = re.compile(pattern).findall, 0
    while start < len(text):
        found = find(text, start, start + size)
        if start + size < len(text):
            if len(found) < 3:
                size *= 2
                continue
            del found[-2:]
        yield found
        start += sum(map(len, found))


class Pieces(NamedTuple):
    """Byte strings one after the other, with their packed lengths: a row of these stays small on its way through the JVM."""

    lengths: bytes
    data: bytes

    @classmethod
    def of(cls, pieces: pa.Array) -> Pieces:
        return cls(words.pack_numbers(pc.binary_length(pieces).to_numpy()), b"".join(pieces.to_pylist()))

    def ends(self) -> np.ndarray:
        return np.append(0, np.cumsum(words.unpack_numbers(self.lengths).astype(np.int64)))

    def array(self) -> pa.Array:
        ends = self.ends().astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(self.data)])

    def groups(self, groups: int) -> np.ndarray:
        """The group that encodes each string, by its hash."""
        ends, sums = self.ends(), words.prefix_sums(np.frombuffer(self.data, np.uint8))
        return ((words.range_hash(sums, ends[:-1], ends[1:]) >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)).astype(np.int64)


def _places(order: np.ndarray) -> np.ndarray:
    """Where each item went when the items were put in this order."""
    places = np.empty(len(order), np.int64)
    places[order] = np.arange(len(order))
    return places


def number_texts(texts: pa.Array, pattern: str) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct pre-tokens of some texts, those of all texts in order as places among them, and where each text ends.

    The most frequent stand first, as small numbers take less room.
    """
    counts, pieces = [0], []
    for text in texts:
        found = [pa.array(part, pa.string()) for part in pre_tokens(text.as_py() or "", pattern)]
        counts.append(sum(map(len, found)))
        pieces += found
    coded = pa.chunked_array(pieces, pa.string()).combine_chunks().dictionary_encode()
    codes = coded.indices.to_numpy()
    order = np.argsort(-np.bincount(codes, minlength=len(coded.dictionary)), kind="stable")
    return coded.dictionary.cast(pa.binary()).take(pa.array(order)), _places(order)[codes], np.cumsum(counts)


def _lists(values: pa.Array, ends: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), values)


def _encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def encode(docs: DataFrame, ranks: dict[bytes, int], keep: list[str], text: str = "text") -> DataFrame:
    """``keep`` columns of ``docs`` with ``ids``, the token ids of its text as an array.

    The ids are those of the tokenizer library for the whole text, without special tokens.
    Null and empty texts have an empty array, repeated rows are encoded like any others,
    and a kept column named ``ids`` is replaced.
    """
    return encode_with(docs, ranks, keep, {"ids": "array<int>"}, lambda: lambda ids: [ids], text)


def encode_with(docs: DataFrame, ranks: dict[bytes, int], keep: list[str], columns: dict[str, str],
                compute: Callable[[], Callable[[pa.ListArray], list[pa.Array]]], text: str = "text") -> DataFrame:
    """Like :func:`encode`, with ``columns`` (names and types) that tasks compute from the ids instead of the ids.

    ``compute`` is called in the tasks and returns the function of some texts' ids.
    """
    keep = [c for c in keep if c not in columns]
    row = F.struct(F.lit(0).alias("c"), *(docs[f"`{c}`"].alias(f"c{i}") for i, c in enumerate(keep)))
    rows = docs.select(row.alias("row"), docs[f"`{text}`"].cast("string").alias("text"))
    of_row = rows.schema["row"].dataType.simpleString()
    size = rows.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    groups = 1 + size // GROUP_BYTES
    pattern, shared = split_pattern(), docs.sparkSession.sparkContext.broadcast(ranks)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each block a row for every text, then one for every group that encodes some of its pre-tokens."""
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for chunk in words.chunks(batch.column(1), BLOCK_BYTES):
                part = batch.slice(chunk.first, chunk.last - chunk.first)
                distinct, numbers, ends = number_texts(part.column(1), pattern)
                packed = [words.pack_numbers(numbers[a:b]) for a, b in zip(ends, ends[1:])]
                yield pa.RecordBatch.from_arrays([pa.array([block] * len(part), pa.int64()), part.column(0), pa.array(packed, pa.binary()),
                                                  *(pa.nulls(len(part), kind) for kind in (pa.int64(), *[pa.binary()] * 2))], names)
                group = Pieces.of(distinct).groups(groups)
                order = pc.sort_indices(pa.table({"group": group, "piece": distinct}), [("group", "ascending"), ("piece", "ascending")])
                distinct, order = distinct.take(order), order.to_numpy()
                starts = np.flatnonzero(np.diff(group[order], prepend=-1))
                parts = [(words.pack_numbers(order[a:b]), *Pieces.of(distinct[a:b])) for a, b in zip(starts, np.append(starts[1:], len(order)))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block] * len(parts), pa.int64()), pa.nulls(len(parts), part.column(0).type),
                     *(pa.array([x[0] for x in parts], pa.binary()), pa.array(group[order[starts]])),
                     *(pa.array([x[k] for x in parts], pa.binary()) for k in (1, 2))], names)
                block += 1

    def encode_each(met: pa.Table) -> pa.Table:
        encoding = _encoding(shared.value)
        lists = [Pieces(*x).array() for x in zip(met["lengths"].to_pylist(), met["data"].to_pylist())]
        coded = pa.concat_arrays(lists).dictionary_encode()
        ids = pa.array([encoding.encode_ordinary(piece.decode()) for piece in coded.dictionary.to_pylist()], pa.list_(pa.int32()))
        found, start = [], 0
        for part in lists:
            of_part = ids.take(coded.indices[start:start + len(part)])
            found.append([words.pack_numbers(x.to_numpy()) for x in (pc.list_value_length(of_part), of_part.flatten())])
            start += len(part)
        return pa.table({"of": met["of"], "from": met["group"], "lengths": [x for x, _ in found], "ids": [x for _, x in found]})

    def put_back(block: pa.Table, found: pa.Table) -> pa.Table:
        def unpacked(packed: pa.ChunkedArray) -> np.ndarray:
            return np.concatenate([np.zeros(0, np.int64), *(words.unpack_numbers(x).astype(np.int64) for x in packed.to_pylist())])

        texts, ids = block.filter(pc.field("group").is_null()), pa.array([], pa.list_(pa.int32()))
        if found.num_rows:
            found = found.sort_by("from")
            ids = _lists(pa.array(unpacked(found["ids"]), pa.int32()), np.cumsum(unpacked(found["lengths"])))
            ids = ids.take(pa.array(_places(unpacked(block.filter(pc.field("group").is_valid()).sort_by("group")["numbers"]))))
        ids = ids.take(pa.array(unpacked(texts["numbers"])))
        ends = np.append(0, np.cumsum(pc.list_value_length(ids).to_numpy()))
        whole = _lists(ids.flatten(), ends[np.cumsum(pc.binary_length(texts["numbers"]).to_numpy()) // 4])
        return pa.table([texts["row"], *compute()(whole)], ["row", *new])

    new = [f"n{i}" for i in range(len(columns))]
    names = ["block", "row", "numbers", "group", "lengths", "data"]
    blocks = stored_in_buckets(rows.mapInArrow(
        cut, f"block long, row {of_row}, numbers binary, group long, lengths binary, data binary"),
        "pre-tokens", "block", min(100_000, 1 + size // BUCKET_BYTES))
    found = (blocks.filter("group is not null").select(F.col("block").alias("of"), "group", "lengths", "data")
             .groupBy("group").applyInArrow(encode_each, "of long, from long, lengths binary, ids binary"))
    filled = (blocks.drop("lengths", "data").groupBy("block").cogroup(found.groupBy("of"))
              .applyInArrow(put_back, ", ".join([f"row {of_row}", *map(" ".join, zip(new, columns.values()))])))
    return filled.select(*(F.col(f"row.c{i}").alias(c) for i, c in enumerate(keep)), *(F.col(n).alias(c) for n, c in zip(new, columns)))


class TokenBytes:
    """The table of token bytes, joined to arrays of ids: it is as large as the vocabulary, so each task holds it."""

    def __init__(self, ranks: dict[bytes, int]):
        token_bytes = [None] * (max(ranks.values(), default=-1) + 1)
        for piece, token in ranks.items():
            token_bytes[token] = piece
        self.table = pa.array(token_bytes, pa.large_binary())

    def __call__(self, ids: pa.ListArray) -> pa.Array:
        """The bytes that each array of ids stands for."""
        ids = pc.fill_null(ids, [])
        pieces = self.table.take(ids.flatten())
        if pieces.null_count:
            raise ValueError("a token id is not in the vocabulary")
        _, ends, data = pieces.buffers()
        ends = np.frombuffer(ends, np.int64)[:len(pieces) + 1] if len(pieces) else np.zeros(1, np.int64)
        limits = ends[ids.offsets.to_numpy() - ids.offsets[0].as_py()]
        return pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(limits), data]).cast(pa.binary())


def decode(encoded: DataFrame, ranks: dict[bytes, int], ids: str = "ids") -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that its token ids stand for.

    Null and empty arrays give no bytes; an id outside the vocabulary stops the job; a column
    named ``decoded`` is replaced.
    """
    keep = [c for c in encoded.columns if c != "decoded"]
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)
    schema = T.StructType([*encoded.select(*(f"`{c}`" for c in keep)).schema.fields, T.StructField("decoded", T.BinaryType())])

    def join_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_bytes = TokenBytes(shared.value)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(keep)], token_bytes(batch.column(len(keep)))], schema.names)

    return encoded.select(*(f"`{c}`" for c in keep), F.col(ids).alias("tokens")).mapInArrow(join_bytes, schema)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its number of tokens, and digests of their ids (as little-endian 32-bit integers) and of the bytes decoded from them."""
    ranks = read_ranks()
    shared = spark.sparkContext.broadcast(ranks)

    def digests() -> Callable[[pa.ListArray], list[pa.Array]]:
        token_bytes = TokenBytes(shared.value)
        return lambda ids: [
            pc.list_value_length(ids).cast(pa.int64()),
            pa.array([hashlib.sha256(tokens.values.to_numpy().astype("<u4").tobytes()).hexdigest() for tokens in ids], pa.string()),
            pa.array([hashlib.sha256(text.as_buffer()).hexdigest() for text in token_bytes(ids)], pa.string())]

    return encode_with(read_source(spark, tables_dir, "documents"), ranks, ["doc_id"],
                       {"n_tokens": "bigint", "ids_sha256": "string", "decoded_sha256": "string"}, digests)
