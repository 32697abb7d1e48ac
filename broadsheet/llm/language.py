"""Language identification that also finds where a text changes language.

Each word is scored for every language by the letter triples it is made of. The scripts of
a word narrow its candidates to languages written in them. A Viterbi search then labels the
words of a text so that their scores, less a penalty for each change of language, are
highest. The searches of many texts advance together, one word at a time.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.llm import words
from broadsheet.llm.quality import held_out
from broadsheet.sources.tables import read_source

CELLS = 1 << 16
#: Documents of each language that its scores are learnt from at most, on average.
MOST_LEARNT = 20_000
SWITCH_PENALTY = 12.0
UNKNOWN = "und"
#: Words times languages that are searched together.
TOGETHER = 8_000_000

# First bytes of UTF-8 characters by script; a word belongs to its highest-numbered script.
SCRIPTS = {"latin": (0xC3, 0xC9), "greek": (0xCD, 0xCF), "cyrillic": (0xD0, 0xD4), "hebrew": (0xD6, 0xD7),
           "arabic": (0xD8, 0xDB), "indic": (0xE0, 0xE0), "other": (0xE1, 0xE1), "kana": (0xE3, 0xE3),
           "han": (0xE4, 0xE9), "hangul": (0xEA, 0xED)}
_SCRIPT = np.zeros(256, np.uint8)
_SCRIPT[65:91] = _SCRIPT[97:123] = 1
for _k, (_low, _high) in enumerate(SCRIPTS.values(), 1):
    _SCRIPT[_low:_high + 1] = _k
_LETTER = (_SCRIPT > 0) | (np.arange(256) >= 128)
_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32
_FOLD[~_LETTER] = 0


class LanguageModel(NamedTuple):
    """Languages, the log probability of each letter triple, and the scripts each is written in."""

    languages: list[str]
    triples: np.ndarray
    scripts: np.ndarray


def word_letters(chunk: words.Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte range and row of the chunk's runs of letters (other characters separate)."""
    return words.find_words(chunk, ~_LETTER)


def letter_triples(data: np.ndarray) -> np.ndarray:
    """For each byte, a cell number of it and its neighbours; non-letters count as blanks."""
    b = _FOLD[data]
    cell = b * np.uint32(0x9E3779B1)
    cell[1:] += b[:-1] * np.uint32(0x85EBCA77)
    cell[:-1] += b[1:] * np.uint32(0xC2B2AE3D)
    return (cell ^ (cell >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(16)


def learn(docs: DataFrame, most: int = MOST_LEARNT) -> LanguageModel:
    """Learn from the texts of ``docs`` (``text``, ``lang``); rows without a language are ignored.

    Uses the whole texts of all rows of a language that has up to ``most``, and of about
    ``most`` rows of a larger one, chosen by a hash of the text; the row with the smallest
    hash is always among them, so that no language is left out.
    """
    known = docs.filter("lang is not null and text is not null").select(
        "text", F.col("lang").alias("lang"), F.pmod(F.xxhash64("text"), F.lit(1 << 40)).alias("hash"))
    sizes = known.groupBy("lang").agg(F.min("hash").alias("least"), F.count("*").alias("rows"))
    bounds = sizes.select("lang", F.greatest("least", F.lit(float(1 << 40)) * most / F.col("rows")).alias("bound"))
    known = known.join(F.broadcast(bounds), "lang").filter("hash <= bound").select("text", "lang")
    schema = "lang string, script boolean, cell int, n long"

    def count(batches):
        triples: dict[str, np.ndarray] = {}
        for batch in batches:
            column, langs = batch.column(0), batch.column(1).to_pylist()
            for chunk in words.chunks(column):
                start, end, row = word_letters(chunk)
                if not len(start):
                    continue
                cells = letter_triples(chunk.data)
                script = np.maximum.reduceat(_SCRIPT[chunk.data], start)
                codes, names = np.unique(np.array(langs[chunk.first:chunk.last], object).astype(str), return_inverse=True)
                of_byte = np.repeat(names, np.diff(chunk.offsets))
                letter = _LETTER[chunk.data]
                for k, name in enumerate(codes):
                    total = triples.setdefault(str(name), np.zeros(CELLS + 16, np.int64))
                    total[:CELLS] += np.bincount(cells[letter & (of_byte == k)], minlength=CELLS)
                    total[CELLS:] += np.bincount(script[names[row] == k], minlength=16)
        for name, total in triples.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(at), pa.string()), pa.array(at >= CELLS), pa.array(
                np.where(at >= CELLS, at - CELLS, at).astype(np.int32)), pa.array(total[at])], ["lang", "script", "cell", "n"])

    counts = known.mapInArrow(count, schema).groupBy("lang", "script", "cell").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(counts["lang"].unique())
    triples, scripts = np.ones((CELLS, len(names))), np.zeros((16, len(names)))
    for k, name in enumerate(names):
        own = counts[counts["lang"] == name]
        for table, part in ((triples, own[~own["script"]]), (scripts, own[own["script"]])):
            table[part["cell"].to_numpy(), k] += part["n"].to_numpy()
    return LanguageModel(names, np.log(triples / triples.sum(0)).astype(np.float32),
                         scripts > 0.002 * np.maximum(scripts.sum(0), 1))


def best_labels(scores: np.ndarray, first: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The best label of each word, for many texts at once.

    ``scores`` has a row for each word and a column for each label; text i has the words
    from ``first[i]`` up to ``first[i + 1]``.
    """
    length = np.diff(first)
    order = np.argsort(-length, kind="stable")
    begin, length = first[:-1][order], length[order]
    labels = np.zeros(len(scores), np.int16)
    if not len(scores):
        return labels
    switched = np.zeros(scores.shape, bool)
    best = np.zeros(len(scores), np.int16)
    longest = int(length[0])
    active = np.searchsorted(-length, -np.arange(longest), "left")  # texts with a word at each step
    state = scores[begin[:active[0]]].astype(np.float64)
    last = np.zeros(len(length), np.int16)
    for t in range(1, longest + 1):
        n = active[t] if t < longest else 0
        last[n:len(state)] = state[n:].argmax(1)
        if not n:
            break
        state = state[:n]
        at = begin[:n] + t
        top = state.argmax(1)
        best[at] = top
        other = state[np.arange(n), top][:, None] - penalty
        switched[at] = other > state
        state = np.maximum(state, other) + scores[at]
    now = last
    for t in range(longest - 1, -1, -1):
        n = active[t]
        at = begin[:n] + t
        labels[at] = now[:n]
        now[:n] = np.where(switched[at, now[:n]], best[at], now[:n])
    return labels


def label_texts(column: pa.Array, model: LanguageModel, penalty: float = SWITCH_PENALTY) -> list:
    """Language, score and spans of each text in a column."""
    count = len(model.languages)
    names = np.array([*model.languages, UNKNOWN], object)
    found, score, spans = np.full(len(column), count), np.zeros(len(column)), [[] for _ in range(len(column))]
    plain = np.zeros(len(column), bool)  # texts with a letter from A to Z
    held: list[tuple] = []

    def search() -> None:
        if not held:
            return
        row, start, end, size, scores = (np.concatenate(x) for x in zip(*held))
        held.clear()
        rows, first = np.unique(row, return_index=True)
        first = np.append(first, len(row))
        labels = best_labels(scores, first, penalty)
        place = np.searchsorted(rows, row)
        letters = np.zeros((len(rows), count))
        np.add.at(letters, (place, labels), size)
        found[rows] = letters.argmax(1)
        score[rows] = letters.max(1) / letters.sum(1)
        new = np.flatnonzero(np.concatenate([[True], (labels[1:] != labels[:-1]) | (row[1:] != row[:-1])]))
        for a, b in zip(new, np.append(new[1:], len(row)) - 1):
            spans[row[a]].append({"start": int(start[a]), "end": int(end[b]), "lang": names[labels[a]]})

    for chunk in words.chunks(column):
        start, end, row = word_letters(chunk)
        if not len(start) or not count:
            continue
        letters = np.flatnonzero(_LETTER[chunk.data] & (chunk.data < 128))
        plain[chunk.first:chunk.last] = np.diff(np.searchsorted(letters, chunk.offsets)) > 0
        scores = np.add.reduceat(model.triples[letter_triples(chunk.data)] * _LETTER[chunk.data][:, None], start, axis=0)
        script = np.maximum.reduceat(_SCRIPT[chunk.data], start)
        fits = model.scripts[script]
        scores = np.where(fits | ~fits.any(1)[:, None], scores, scores.min(1)[:, None] - 20)
        char = np.concatenate([[0], np.cumsum((chunk.data & 0xC0) != 0x80)])
        base = char[chunk.offsets[:-1]][row]
        held.append((row + chunk.first, char[start] - base, char[end] - base, end - start, scores - scores.max(1)[:, None]))
        if sum(len(h[0]) for h in held) * count > TOGETHER:
            search()
    search()
    for i in np.flatnonzero((score > 0) & ~plain):
        # A text whose only "letters" are other characters beyond ASCII has no language.
        if not any(map(str.isalpha, column[int(i)].as_py())):
            found[i], score[i], spans[i] = count, 0.0, []
    return [pa.array(names[found], pa.string()), pa.array(score), spans]


def add_language(docs: DataFrame, model: LanguageModel, keep: list[str], text: str = "text",
                 penalty: float = SWITCH_PENALTY) -> DataFrame:
    """``keep`` columns of ``docs`` with ``lang_pred``, ``score`` and ``spans``.

    ``lang_pred`` is the language of most letters, ``score`` their share (0 to 1), and
    ``spans`` the runs of one language by code points. A text without letters, empty or
    null, is ``und`` with score 0 and no spans. Columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))
    fields = [("lang_pred", "string"), ("score", "double"), ("spans", "array<struct<start:int,end:int,lang:string>>")]
    return words.add_columns(docs, text, lambda: lambda c: label_texts(c, LanguageModel(*shared.value), penalty), fields, keep)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its predicted language, learnt from the documents outside the held-out fold."""
    docs = read_source(spark, tables_dir, "documents")
    model = learn(docs.filter(~held_out()).select("text", "lang"))
    found = add_language(docs.select("doc_id", "text"), model, ["doc_id"])
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "spans")
