"""Counting the tokens of documents under a unigram model over a public vocabulary.

The best split of a word into pieces has the highest sum of piece scores. The words that a
task meets for the first time form a trie, whose nodes are their distinct beginnings. The
best score of each node is computed once, from those of its ancestors, for all words that
share it; a word's token count is stored at its last node.
"""

from __future__ import annotations

import os
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from broadsheet.llm import words
from broadsheet.sources.tables import read_source

#: What the vocabulary puts before each word, in UTF-8.
WORD_START = "▁".encode()
#: Distinct words whose counts a task keeps.
MOST_KEPT = 4_000_000


class Vocabulary(NamedTuple):
    """Sorted piece hashes with their scores by length in bytes, and the score of a byte outside all pieces."""

    pieces: dict[int, tuple[np.ndarray, np.ndarray]]
    unknown: float


def make_vocabulary(pieces: dict[bytes, float]) -> Vocabulary:
    by_length: dict[int, list[tuple[int, float]]] = {}
    for piece, score in pieces.items():
        by_length.setdefault(len(piece), []).append((words.hash_bytes(piece), score))
    tables = {}
    for length in sorted(by_length, reverse=True):
        rows = sorted(by_length[length])
        tables[length] = np.array([h for h, _ in rows], np.uint64), np.array([s for _, s in rows])
    return Vocabulary(tables, min(pieces.values(), default=0.0) - 10)


def read_pieces(tokenizer_dir: str | None = None, file: str = "piece_bpe_32k.model") -> dict[bytes, float]:
    """The pieces of a vocabulary file with their scores.

    A file made by merging has ranks instead of log probabilities; these become
    log(1 / rank), as frequencies fall about in inverse proportion to the rank.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], file))
    ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    scores = [model.get_score(i) for i in ids]
    ranked = min(scores, default=0) < -1000
    return {model.id_to_piece(i).encode(): -float(np.log(2 + k)) if ranked else s for k, (i, s) in enumerate(zip(ids, scores))}


def count_pieces(data: np.ndarray, start: np.ndarray, end: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Number of pieces in the best split of each word (byte ranges of ``data``)."""
    sums = words.prefix_sums(data)
    length = end - start
    of_word = np.repeat(np.arange(len(start)), length)
    depth = np.arange(len(of_word)) - np.repeat(np.cumsum(length) - length, length) + 1
    place = start[of_word] + depth - 1
    beginning = words.range_hash(sums, start[of_word], place + 1)
    _, first, node = np.unique(beginning, return_index=True, return_inverse=True)
    node_at = np.zeros(len(data), np.int64)
    node_at[place] = node
    where, deep = place[first], depth[first]
    best, pieces = np.full(len(first), -np.inf), np.zeros(len(first), np.int64)
    order = np.argsort(deep, kind="stable")
    limits = np.searchsorted(deep[order], np.arange(1, deep.max(initial=0) + 2))
    for d in range(1, len(limits)):
        nodes = order[limits[d - 1]:limits[d]]
        at = where[nodes]
        above = node_at[at - 1] if d > 1 else None
        top = (best[above] if d > 1 else 0.0) + np.full(len(nodes), vocabulary.unknown)
        count = (pieces[above] if d > 1 else 0) + np.ones(len(nodes), np.int64)
        for size, (known, score) in vocabulary.pieces.items():
            if size > d:
                continue
            h = words.range_hash(sums, at - size + 1, at + 1)
            k = np.minimum(np.searchsorted(known, h), len(known) - 1)
            hit = np.flatnonzero(known[k] == h)
            if not len(hit):
                continue
            before = node_at[at[hit] - size] if size < d else None
            total = score[k[hit]] + (best[before] if size < d else 0.0)
            better = total > top[hit]
            hit = hit[better]
            top[hit] = total[better]
            count[hit] = 1 + (pieces[before[better]] if size < d else 0)
        best[nodes], pieces[nodes] = top, count
    return pieces[node_at[end - 1]]


class Counter:
    """Counts the tokens of text columns and remembers the words met so far."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.hashes, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def lookup(self, found: words.Words, data: np.ndarray) -> np.ndarray:
        known, first, which = np.unique(found.hash, return_index=True, return_inverse=True)
        at = np.searchsorted(self.hashes, known)
        new = np.ones(len(known), bool)
        if len(self.hashes):
            new = self.hashes[np.minimum(at, len(self.hashes) - 1)] != known
        counts = np.zeros(len(known), np.int64)
        counts[~new] = self.counts[at[~new]]
        if new.any():
            start, end = found.start[first[new]], found.end[first[new]]
            length = end - start + len(WORD_START)
            stop = np.cumsum(length)
            begin = stop - length
            line = np.empty(stop[-1], np.uint8)
            for k, byte in enumerate(WORD_START):
                line[begin + k] = byte
            inner = np.arange(int((end - start).sum())) - np.repeat(np.cumsum(end - start) - (end - start), end - start)
            line[np.repeat(begin + len(WORD_START), end - start) + inner] = data[np.repeat(start, end - start) + inner]
            counts[new] = count_pieces(line, begin, stop, self.vocabulary)
            if len(self.hashes) > MOST_KEPT:
                self.hashes, self.counts = self.hashes[:0], self.counts[:0]
                self.hashes, self.counts = known, counts
            else:
                merged = np.concatenate([self.hashes, known[new]])
                order = np.argsort(merged, kind="stable")
                self.hashes, self.counts = merged[order], np.concatenate([self.counts, counts[new]])[order]
        return counts[which]

    def __call__(self, column: pa.Array) -> list:
        n_words, n_tokens = np.zeros(len(column), np.int64), np.zeros(len(column), np.int64)
        for chunk in words.chunks(column):
            found = words.hash_words(chunk, fold_case=False)
            if len(found.hash):
                rows = chunk.last - chunk.first
                n_words[chunk.first:chunk.last] = np.bincount(found.row, minlength=rows)
                np.add.at(n_tokens, found.row + chunk.first, self.lookup(found, chunk.data))
        return [pa.array(n_words), pa.array(n_tokens)]


def add_token_counts(docs: DataFrame, pieces: dict[bytes, float], keep: list[str], text: str = "text") -> DataFrame:
    """``keep`` columns of ``docs`` with ``n_words`` and ``n_tokens`` of its text.

    Words are runs of characters other than white space; a byte in no piece is a token of
    its own. Null and empty texts have no tokens. Columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(make_vocabulary(pieces)))
    return words.add_columns(docs, text, lambda: Counter(Vocabulary(*shared.value)),
                             [("n_words", "bigint"), ("n_tokens", "bigint")], keep)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words and tokens."""
    return add_token_counts(read_source(spark, tables_dir, "documents"), read_pieces(), ["doc_id"])
