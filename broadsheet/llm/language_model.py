"""An interpolated modified Kneser-Ney model of word triples, and the probability of texts under it.

Spark first numbers the words, so that frequent ones have short numbers and triples of them
pack closely at every size of the corpus. It then counts the triples and shares them out by
their first two words; how many words stand before each pair is then counted by the pair's
first word, and how many before each word by that word. Every task writes its share as arrays
sorted by hash to the shared folder; the tasks that count and score texts map these files into
memory and look up many words or triples at once. Texts are
sequences of words, lower-cased from A to Z, and one end token, which also stands twice before
the first word.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.llm import words
from broadsheet.llm.quality import held_out
from broadsheet.llm.storage import new_folder
from broadsheet.sources.tables import read_source

#: Words are told apart by this many bits of their hash, and their ids have as many; the highest choose the share of the model.
ID_BITS = 48
#: A word's id is its number times this, modulo 2**48: that spreads neighbouring numbers over the shares.
SPREAD = 0x9E3779B97F4B
#: The end token's hash.
END = np.uint64(0x5EED5EED5EED)
#: Tokens that a task gathers before it passes their triples on.
MOST_GATHERED = 2_000_000
#: Bytes of text for each share of the model; a task counts a share at a time.
SHARE_BYTES = 8 << 20
#: The arrays in the files of each kind.
LAYOUT = {"ids": (np.uint64, np.uint32), "triples": (np.uint32, np.uint32, np.uint8, np.int64), "pairs": (np.uint32, np.uint32, np.uint8, np.int64),
          "contexts": (np.uint32, np.uint32, np.uint8, np.int64, np.int64),
          "firsts": (np.uint64, np.uint32, np.int64), "words": (np.uint64, np.uint32, np.int64)}


class Statistics(NamedTuple):
    """Totals of the training texts: tokens, distinct tokens, distinct pairs, and the discounts."""

    tokens: int
    distinct: int
    pairs: int
    triple_discounts: np.ndarray
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    rest: float


def _local(path: str) -> str | None:
    return "/" + path.removeprefix("file:").lstrip("/") if path.startswith(("file:", "/")) else None


def write_arrays(folder: str, name: str, *arrays: np.ndarray) -> None:
    """Write a file of arrays whole or not at all, so that a repeated task does no harm."""
    system, base = (fs.LocalFileSystem(), _local(folder)) if _local(folder) else fs.FileSystem.from_uri(folder)
    system.create_dir(base, recursive=True)
    part = f"{base}/.{name}-{uuid.uuid4().hex}"
    with system.open_output_stream(part) as out:
        out.write(np.array([x.nbytes for x in arrays], np.int64).tobytes())
        for x in arrays:
            out.write(np.ascontiguousarray(x).tobytes() + bytes(-x.nbytes % 8))
    system.move(part, f"{base}/{name}")


class ArrayFolder:
    """Arrays of a folder mapped into memory.

    From a remote store, files are first copied to the task's own disk, into a folder that goes with this object.
    """

    def __init__(self, folder: str):
        self.folder, self.local, self.open = folder, _local(folder), {}
        self.own = None if self.local else tempfile.TemporaryDirectory()

    def __call__(self, kind: str, share: int) -> list[np.ndarray]:
        name = f"{kind}-{share}"
        if name not in self.open:
            path = f"{self.local or self.own.name}/{name}"
            if self.own:
                system, base = fs.FileSystem.from_uri(self.folder)
                if system.get_file_info(f"{base}/{name}").type != fs.FileType.NotFound:
                    fs.copy_files(f"{base}/{name}", path, source_filesystem=system, destination_filesystem=fs.LocalFileSystem())
            found, at = [np.zeros(0, k) for k in LAYOUT[kind]], 8 * len(LAYOUT[kind])
            if os.path.exists(path):
                data = np.asarray(np.memmap(path, np.uint8, "r"))
                for k, size in enumerate(data[:at].view(np.int64).tolist()):
                    found[k] = data[at:at + size].view(LAYOUT[kind][k])
                    at += size + -size % 8
            self.open[name] = found
        return self.open[name]


def key_arrays(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted 64-bit hashes as the starts of some eight hashes each with equal first bits, and the 32 bits after those.

    A hash that is not among them is taken for one of them about once in 500 million times.
    """
    bits = max(1, (len(key) // 8).bit_length())
    starts = np.searchsorted(key >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64))
    return starts.astype(np.uint32), (key >> np.uint64(32 - bits)).astype(np.uint32)


def find_keys(starts: np.ndarray, known: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of hashes in :func:`key_arrays`, and which are there."""
    bits = (len(starts) - 1).bit_length() - 1
    top, low = (key >> np.uint64(64 - bits)).astype(np.int64), (key >> np.uint64(32 - bits)).astype(np.uint32)
    place, stop = starts[top].astype(np.int64), starts[top + 1].astype(np.int64)
    end, last = stop, len(known) - 1
    for _ in range(int((stop - place).max(initial=0)).bit_length()):
        middle = (place + end) >> 1
        less = (known[np.minimum(middle, last)] < low) & (place < end)
        place, end = np.where(less, middle + 1, place), np.where(less, end, middle)
    return place, (place < stop) & (known[np.minimum(place, last)] == low)


def count_arrays(n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Counts in a byte each, and the places and values of those from 255."""
    large = np.flatnonzero(n >= 255)
    return np.minimum(n, 255).astype(np.uint8), np.column_stack([large, n[large]]).astype(np.int64)


def distinct_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of each row among the distinct ones, and those, the most common first: few statistics differ."""
    key = np.zeros(len(rows), np.uint64)
    for column in rows.T.astype(np.uint64):
        key = pair_key(key, column)
    _, at, which, often = np.unique(key, return_index=True, return_inverse=True, return_counts=True)
    ranked = np.argsort(-often)
    rank = np.empty(len(ranked), np.int64)
    rank[ranked] = np.arange(len(ranked))
    return rank[which], rows[at[ranked]]


def read_counts(small: np.ndarray, large: np.ndarray, place: np.ndarray) -> np.ndarray:
    n, large = small[place].astype(np.int64), large.reshape(-1, 2)
    at = np.flatnonzero(n == 255)
    n[at] = large[np.searchsorted(large[:, 0], place[at]), 1]
    return n


def _ids(numbers: np.ndarray) -> np.ndarray:
    return numbers * np.uint64(SPREAD) & np.uint64((1 << ID_BITS) - 1)


def _numbers(ids: np.ndarray) -> np.ndarray:
    """The numbers that :func:`_ids` made ids of."""
    return ids * np.uint64(pow(SPREAD, -1, 1 << ID_BITS)) & np.uint64((1 << ID_BITS) - 1)


def _packed(bits: int, share: np.ndarray, *columns: np.ndarray) -> dict[str, list]:
    """Columns of numbers by share, compressed; rows are put in the order of the first column, which is kept as differences."""
    columns = [x.astype(np.uint64) for x in columns]
    order = np.argsort(share.astype(np.uint64) << np.uint64(64 - bits) | columns[0])
    share, columns = share[order], [x[order] for x in columns]
    cuts = np.append(_runs(share), len(share))
    out: dict[str, list] = {"share": share[cuts[:-1]].astype(np.int32).tolist(), "numbers": []}
    for a, b in zip(cuts, cuts[1:]):
        data = words.pack_numbers(np.concatenate([np.diff(columns[0][a:b], prepend=np.uint64(0)), *(x[a:b] for x in columns[1:])]), 6)
        out["numbers"].append(len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True))
    return out


def _unpacked(group: pd.DataFrame, width: int) -> list[np.ndarray]:
    """The ``width`` columns of a share."""
    parts = []
    for data in group["numbers"]:
        data = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)
        parts.append(words.unpack_numbers(data, 6).reshape(width, -1))
        parts[-1][0] = np.cumsum(parts[-1][0])
    return list(np.concatenate(parts, axis=1))


def pair_key(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return words.mix(first * np.uint64(0x9E3779B97F4A7C15) + second)


def token_triples(chunk: words.Chunk, ids_of: Callable[[np.ndarray], np.ndarray]) -> tuple[np.ndarray, ...]:
    """The ids of each token of the chunk's texts and of the two before it (first, second to last, last), and the row it is in."""
    found = words.hash_words(chunk)
    ids = ids_of(np.append(found.hash >> np.uint64(64 - ID_BITS), END))
    ids, end = ids[:-1], ids[-1]
    rows = chunk.last - chunk.first
    edges = words.first_of_row(found.row, rows)
    first = np.insert(ids, edges[:-1], end)
    before = np.concatenate([[end], first[:-1]])
    before[edges[:-1] + np.arange(rows)] = end
    return before, first, np.insert(ids, edges[1:], end), np.insert(found.row, edges[1:], np.arange(rows))


def _gathered(key: np.ndarray, values: list[np.ndarray], counts: list[np.ndarray]) -> list[np.ndarray]:
    """Keys once each in order, with their values and summed counts."""
    order = np.argsort(key)
    runs = _runs(key[order])
    at = order[runs]
    return [key[at], *(x[at] for x in values), *(np.add.reduceat(n[order], runs) for n in counts)]


def _runs(values: np.ndarray) -> np.ndarray:
    """Where runs of equal values begin."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, np.int64)


def _how_many(n: np.ndarray) -> list[float]:
    """How many counts are 1, 2, 3 and 4."""
    return [float(np.sum(n == k)) for k in (1, 2, 3, 4)]


def _by_run(n: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """For each run of counts: their sum, and how many are 1, 2, and 3 or more."""
    return np.column_stack([np.add.reduceat(x, runs, dtype=np.int64) for x in (n, n == 1, n == 2, n > 2)])


def _discounts(n: np.ndarray) -> np.ndarray:
    """Discounts of counts 0, 1, 2 and 3 or more, from the numbers of items counted 1 to 4 times."""
    if min(n) <= 0:  # too few texts for the estimate
        return np.array([0, 0.5, 0.75, 0.9])
    y = n[0] / (n[0] + 2 * n[1])
    found = np.array([0, 1 - 2 * y * n[1] / n[0], 2 - 3 * y * n[2] / n[1], 3 - 4 * y * n[3] / n[2]])
    return np.clip(found, [0, 0.05, 0.05, 0.05], [0, 0.95, 1.95, 2.95])


PACKED = "share int, numbers binary"


def _gather(docs: DataFrame, text: str, arrays_of: Callable[[], Callable[[words.Chunk], tuple]], pack: Callable[..., dict]) -> DataFrame:
    """Packed rows of what ``arrays_of`` finds in the texts, some million tokens at a time."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, held, size = arrays_of(), [], 0

        def passed_on() -> pa.RecordBatch:
            rows = pack(*(np.concatenate(x) for x in zip(*held)))
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(rows["share"], pa.int32()), pa.array(rows["numbers"], pa.binary())],
                                              ["share", "numbers"])

        for batch in batches:
            for chunk in words.chunks(batch.column(0)):
                held.append(find(chunk))
                size += len(held[-1][0])
                if size > MOST_GATHERED:
                    yield passed_on()
                    size = 0
        if held:
            yield passed_on()

    return docs.select(F.col(text).cast("string").alias("text")).mapInArrow(gather, PACKED)


def number_words(docs: DataFrame, folder: str, bits: int, text: str = "text") -> None:
    """Number the words of ``docs``, in each share the most frequent first, and write their ids to ``folder``."""
    rest = np.uint64(ID_BITS - bits)

    def tokens(chunk: words.Chunk) -> tuple:
        hashed, n = np.unique(words.hash_words(chunk).hash >> np.uint64(64 - ID_BITS), return_counts=True)
        return np.append(hashed, END), np.append(n, chunk.last - chunk.first)

    def pack(hashed: np.ndarray, n: np.ndarray) -> dict:
        hashed, n = _gathered(hashed, [], [n])
        return _packed(bits, hashed >> rest, hashed & (np.uint64(1) << rest) - np.uint64(1), n)

    def write_ids(group: pd.DataFrame) -> pd.DataFrame:
        share = int(group["share"].iloc[0])
        hashed, n = _unpacked(group, 2)
        hashed, n = _gathered(hashed, [], [n])
        rank = np.empty(len(n), np.uint32)
        rank[np.argsort(-n.astype(np.int64), kind="stable")] = np.arange(1, len(n) + 1)
        write_arrays(folder, f"ids-{share}", np.uint64(share) << rest | hashed, rank)
        return pd.DataFrame({"words": [len(n)]})

    _gather(docs, text, lambda: tokens, pack).groupBy("share").applyInPandas(write_ids, "words long").agg(F.sum("words")).collect()


def count(docs: DataFrame, folder: str, bits: int, text: str = "text") -> Statistics:
    """Count the texts of ``docs``, whose words are numbered, and write the model's arrays, in 2**``bits`` shares, to ``folder``."""
    of_hash, of_word = np.uint64(64 - bits), np.uint64(ID_BITS - bits)

    def triples_of() -> Callable[[words.Chunk], tuple]:
        ids_of = WordTable(folder, bits).ids
        return lambda chunk: token_triples(chunk, ids_of)[:3]

    def pack(before: np.ndarray, first: np.ndarray, second: np.ndarray) -> dict:
        _, before, first, second, n = _gathered(pair_key(pair_key(before, first), second), [before, first, second],
                                                [np.ones(len(first), np.int64)])
        return _packed(bits, pair_key(before, first) >> of_hash, *map(_numbers, (first, before, second)), n)

    def rows_of(share: np.ndarray, ids: list[np.ndarray], counts: list[np.ndarray], totals: list[float]) -> pd.DataFrame:
        """Packed rows for the next step; the totals of the share travel with the first."""
        out = pd.DataFrame(_packed(bits, share, *map(_numbers, ids), *counts))
        out["totals"] = [totals if k == 0 else None for k in range(len(out))]
        return out

    def columns_of(group: pd.DataFrame, ids: int, counts: int) -> list[np.ndarray]:
        found = _unpacked(group, ids + counts)
        return [*map(_ids, found[:ids]), *(x.astype(np.int64) for x in found[ids:])]

    def totals_of(group: pd.DataFrame, size: int) -> np.ndarray:
        return sum((np.array(x) for x in group["totals"] if x is not None), np.zeros(size))

    def write_triples(group: pd.DataFrame) -> pd.DataFrame:
        """Write one share of the triples and the statistics of their first two words; return how many words precede each pair."""
        share = int(group["share"].iloc[0])
        first, before, second, n = columns_of(group, 3, 1)
        context = pair_key(before, first)
        key, context, first, second, n = _gathered(pair_key(context, second), [context, first, second], [n])
        write_arrays(folder, f"triples-{share}", *key_arrays(key), *count_arrays(n))
        order = np.argsort(context)
        runs = _runs(context[order])
        totals = _by_run(n[order], runs)
        which, totals = distinct_rows(totals)
        write_arrays(folder, f"contexts-{share}", *key_arrays(context[order][runs] << np.uint64(bits)), *count_arrays(which), totals)
        _, first, second, before, tokens = _gathered(pair_key(first, second), [first, second], [np.ones(len(n), np.int64), n])
        return rows_of(first >> of_word, [first, second], [before, tokens], _how_many(n))

    def write_pairs(group: pd.DataFrame) -> pd.DataFrame:
        """Write how many words precede each pair of a share, and the statistics of its first words; return how many precede each second."""
        share = int(group["share"].iloc[0])
        first, second, n, tokens = columns_of(group, 2, 2)
        key, first, second, n, tokens = _gathered(pair_key(first, second), [first, second], [n, tokens])
        write_arrays(folder, f"pairs-{share}", *key_arrays(key), *count_arrays(n))
        order = np.argsort(first)
        runs = _runs(first[order])
        which, totals = distinct_rows(np.column_stack([np.add.reduceat(tokens[order], runs), _by_run(n[order], runs)]))
        write_arrays(folder, f"firsts-{share}", first[order][runs], which.astype(np.uint32), totals)
        second, before = np.unique(second, return_counts=True)
        return rows_of(second >> of_word, [second], [before],
                       [*totals_of(group, 4), float(tokens.sum()), float(len(runs)), float(len(n)), *_how_many(n)])

    def write_words(group: pd.DataFrame) -> pd.DataFrame:
        """Write the number of distinct words before each word of a share; return the totals of all that came."""
        second, before = columns_of(group, 1, 1)
        second, before = _gathered(second, [], [before])
        which, distinct = distinct_rows(before[:, None])
        write_arrays(folder, f"words-{int(group['share'].iloc[0])}", second, which.astype(np.uint32), distinct)
        return pd.DataFrame({"totals": [[*totals_of(group, 11), *_how_many(before), float(np.sum(before > 2))]]})

    triples = _gather(docs, text, triples_of, pack)
    pairs = triples.groupBy("share").applyInPandas(write_triples, f"{PACKED}, totals array<double>")
    seconds = pairs.groupBy("share").applyInPandas(write_pairs, f"{PACKED}, totals array<double>")
    found = seconds.groupBy("share").applyInPandas(write_words, "totals array<double>").collect()
    total = sum((np.array(r[0]) for r in found), np.zeros(16))
    word = _discounts(total[11:15])
    rest = float(word[1:] @ [total[11], total[12], total[15]])
    return Statistics(int(total[4]), int(total[5]), int(total[6]), _discounts(total[:4]), _discounts(total[7:11]), word, rest)


def _discounted(n: np.ndarray, totals: np.ndarray, discounts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Probabilities from counts after a context with these totals, and from those after a shorter context."""
    total = totals[:, 0]
    n, after = np.where(total > 0, n, 0), np.maximum(total, 1)
    left = np.where(total > 0, totals[:, 1:] @ discounts[1:] / after, 1.0)
    return (n - discounts[np.minimum(n, 3)]) / after + left * shorter


class WordTable:
    """What the model's folder holds of single words."""

    def __init__(self, folder: str, bits: int):
        self.arrays, self.bits = ArrayFolder(folder), bits

    def _by_share(self, kind: str, share: np.ndarray, key: np.ndarray) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
        """For each share that has any: the positions asked, in the order of their keys, and its arrays."""
        order = np.argsort(share << np.uint64(64 - self.bits) | key >> np.uint64(self.bits))
        cuts = np.append(_runs(share[order]), len(order))
        for a, b in zip(cuts, cuts[1:]):
            arrays = self.arrays(kind, int(share[order[a]]))
            if len(arrays[0]):
                yield order[a:b], arrays

    def _find(self, kind: str, wanted: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, list[np.ndarray]]]:
        """For each share that has any of these words: their positions, their places in its arrays, and those after the first."""
        for at, (known, *arrays) in self._by_share(kind, wanted >> np.uint64(ID_BITS - self.bits), wanted << np.uint64(64 - ID_BITS)):
            place = np.minimum(np.searchsorted(known, wanted[at]), len(known) - 1)
            there = known[place] == wanted[at]
            yield at[there], place[there], arrays

    def statistics(self, kind: str, ids: np.ndarray, width: int) -> np.ndarray:
        """The numbers kept for each word; zeros for unknown ones."""
        out = np.zeros((len(ids), width), np.int64)
        for at, place, (which, totals) in self._find(kind, ids):
            out[at] = totals.reshape(-1, width)[which[place]]
        return out

    def ids(self, hashed: np.ndarray) -> np.ndarray:
        """The id of each word by its hash; 0 for words that no counted text has."""
        known, which = np.unique(hashed, return_inverse=True)
        numbers = np.zeros(len(known), np.uint64)
        for at, place, (rank,) in self._find("ids", known):
            numbers[at] = rank[place].astype(np.uint64) << np.uint64(self.bits) | known[at] >> np.uint64(ID_BITS - self.bits)
        return _ids(numbers)[which]


class Scorer(WordTable):
    """Log10 probabilities of texts under a counted model."""

    def __init__(self, folder: str, bits: int, statistics: Statistics):
        super().__init__(folder, bits)
        self.s = statistics

    def _counts(self, kind: str, share: np.ndarray, key: np.ndarray) -> np.ndarray:
        n = np.zeros(len(key), np.int64)
        for at, (starts, known, small, large) in self._by_share(kind, share, key):
            place, there = find_keys(starts, known, key[at])
            n[at[there]] = read_counts(small, large, place[there])
        return n

    def _contexts(self, context: np.ndarray) -> np.ndarray:
        """The totals of what follows two words."""
        out, key = np.zeros((len(context), 4), np.int64), context << np.uint64(self.bits)
        for at, (starts, known, small, large, totals) in self._by_share("contexts", context >> np.uint64(64 - self.bits), key):
            place, there = find_keys(starts, known, key[at])
            out[at[there]] = totals.reshape(-1, 4)[read_counts(small, large, place[there])]
        return out

    def tokens(self, before: np.ndarray, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Training count of each last word, and its probability after the two before it."""
        s = self.s
        known, which = np.unique(np.concatenate([first, second]), return_inverse=True)
        one, two = which[:len(first)], which[len(first):]
        totals, preceding = self.statistics("firsts", known, 5), self.statistics("words", known, 1)[:, 0]
        pairs = max(s.pairs, 1)
        by_word = (preceding - s.word_discounts[np.minimum(preceding, 3)]) / pairs
        by_word += (s.rest / pairs if s.pairs else 1.0) / (s.distinct + 1)
        n = self._counts("pairs", first >> np.uint64(ID_BITS - self.bits), pair_key(first, second))
        by_pair = _discounted(n, totals[one, 1:], s.pair_discounts, by_word[two])
        context = pair_key(before, first)
        n = self._counts("triples", context >> np.uint64(64 - self.bits), pair_key(context, second))
        return totals[two, 0], _discounted(n, self._contexts(context), s.triple_discounts, by_pair)

    def __call__(self, column: pa.Array) -> list:
        s, out = self.s, np.zeros((4, len(column)))
        for chunk in words.chunks(column):
            before, first, second, row = token_triples(chunk, self.ids)
            seen, p = self.tokens(before, first, second)
            base = np.log10((seen + 0.1) / (s.tokens + 0.1 * (s.distinct + 1)))
            rows = chunk.last - chunk.first
            for k, x in enumerate((np.ones(len(row)), seen > 0, base, np.log10(p))):
                out[k, chunk.first:chunk.last] = np.bincount(row, x, minlength=rows)
        return [pa.array(out[0].astype(np.int64)), pa.array(out[1].astype(np.int64)), pa.array(out[2]), pa.array(out[3])]


def train(docs: DataFrame, text: str = "text") -> tuple[str, int, Statistics]:
    """Count the texts of ``docs`` into a new folder; the number of shares follows from the size of all texts."""
    size = docs.agg(F.sum(F.octet_length(F.col(text).cast("string")).cast("long"))).first()[0] or 0
    bits = max(4, (size // SHARE_BYTES).bit_length())
    folder = new_folder(docs.sparkSession, "language-model")
    number_words(docs, folder, bits, text)
    return folder, bits, count(docs, folder, bits, text)


def add_log_probability(docs: DataFrame, model: tuple[str, int, Statistics], keep: list[str], text: str = "text") -> DataFrame:
    """``keep`` columns of ``docs`` with ``n_tokens``, ``n_known``, ``base_score`` and ``score`` of its text.

    ``score`` is the text's log10 probability under the model, ``base_score`` that under
    smoothed word frequencies alone. Null and empty texts consist of the end token.
    Perplexity is ``10 ** (-score / n_tokens)``. Columns of these names are replaced.
    """
    fields = [("n_tokens", "bigint"), ("n_known", "bigint"), ("base_score", "double"), ("score", "double")]
    return words.add_columns(docs, text, lambda: Scorer(*model), fields, keep)


def document_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its probability under a model of the documents outside a held-out tenth."""
    docs = read_source(spark, tables_dir, "documents").select("doc_id", "text")
    out = held_out("doc_id", 10, 0)
    model = train(docs.filter(~out))
    found = add_log_probability(docs, model, ["doc_id"])
    return found.select("doc_id", out.alias("held_out"), "n_tokens", "n_known",
                        F.lit(model[2].tokens).cast("long").alias("train_tokens"), "base_score", "score")
