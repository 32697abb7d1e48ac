"""Finding passages of benchmark questions and answers in documents.

Texts are compared as sequences of words without case and punctuation. Every benchmark
item is cut into short anchors, all of which form one Aho-Corasick automaton; each document
is scanned once, and around every anchor found the words are compared in both directions
for as long as they agree. An agreement of at least a window's length marks its words.
"""

from __future__ import annotations

import re
from bisect import bisect_left

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.llm import words
from broadsheet.sources.tables import read_source

WINDOW = 13
#: Any window holds a whole anchor, as anchors of this many words follow each other in an item.
ANCHOR = (WINDOW + 1) // 2
#: Characters of benchmark text in one automaton; a larger benchmark takes several scans.
AUTOMATON_CHARS = 1_000_000

_NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_WORD = re.compile("[0-9A-Za-z\u0080-\U0010ffff]+")
HITS = "array<struct<item_id:bigint,first_word:int,last_word:int,start:int,end:int>>"


def normal_words(text: str) -> list[bytes]:
    """The text's words: runs of digits, letters and other non-ASCII characters, A-Z lower-cased."""
    return text.encode("utf-8", "replace").translate(_NORMAL).split()


class Matcher:
    """The automaton of some benchmark items, with what is needed to extend its matches."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items = [(i, normal_words(t or "")) for i, t in items]
        anchors: dict[bytes, list[tuple[int, int, int]]] = {}
        for n, (_, item) in enumerate(self.items):
            size = len(item) if len(item) < WINDOW else ANCHOR
            for at in range(0, len(item) - size + 1, size) if item else ():
                anchors.setdefault(b" ".join(item[at:at + size]), []).append((n, at, size))
        self.automaton = ahocorasick.Automaton()
        for anchor, places in anchors.items():
            self.automaton.add_word(f" {anchor.decode('latin-1')} ", (len(anchor) + 2, places))
        self.empty = not anchors
        if anchors:
            self.automaton.make_automaton()

    def find(self, text: list[bytes]) -> list[tuple[int, int, int]]:
        """Agreements of a window or more, as (item id, first word, last word), sorted."""
        if self.empty or not text:
            return []
        line = f" {b' '.join(text).decode('latin-1')} "
        starts: list[int] = []
        reached: dict[tuple[int, int], int] = {}
        found = set()
        for end, (length, places) in self.automaton.iter(line):
            if not starts:
                at = 1
                for word in text:
                    starts.append(at)
                    at += len(word) + 1
            word = bisect_left(starts, end - length + 2)
            for n, at, size in places:
                item_id, item = self.items[n]
                line_up = (n, word - at)
                if reached.get(line_up, -1) >= word:
                    continue
                low, high = word, word + size
                while low > 0 and low - word + at > 0 and text[low - 1] == item[low - word + at - 1]:
                    low -= 1
                while high < len(text) and high - word + at < len(item) and text[high] == item[high - word + at]:
                    high += 1
                reached[line_up] = high - 1
                if high - low >= min(WINDOW, len(item)):
                    found.add((item_id, low, high - 1))
        return sorted(found)


def _scan(docs: DataFrame, items: list[tuple[int, str]], keep: list[str], text: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def compute():
        matcher = Matcher(shared.value)

        def function(column: pa.Array) -> list:
            counts, hits = [], []
            for value in column:
                value = value.as_py() or ""
                found = normal_words(value)
                counts.append(len(found))
                runs = matcher.find(found)
                if runs:
                    places = [m.span() for m in _WORD.finditer(value)]
                    runs = [{"item_id": i, "first_word": a, "last_word": b, "start": places[a][0], "end": places[b][1]}
                            for i, a, b in runs]
                hits.append(runs)
            return [pa.array(counts, pa.int64()), hits]
        return function

    return words.add_columns(docs, text, compute, [("n_words", "bigint"), ("__hits", HITS)], keep)


def find_passages(docs: DataFrame, benchmark: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """``keep`` columns of ``docs`` with ``n_words`` and ``hits``, the benchmark passages in its text.

    ``benchmark`` has ``item_id`` and ``text``. A hit gives its item, its first and last
    word, and its code-point range in the original text. An item shorter than a window
    counts where it occurs whole; null and empty texts have no words and no hits. Columns
    named ``n_words`` and ``hits`` are replaced.
    """
    texts = benchmark.select(F.col("item_id").cast("long"), "text").filter("text is not null")
    size = texts.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    scans = size // AUTOMATON_CHARS + 1
    keep = [c for c in keep if c not in ("n_words", "hits", "__all")]
    out = docs.withColumn("__all", F.array().cast(HITS))
    for k in range(scans):
        part = texts.filter(F.pmod(F.xxhash64("text", "item_id"), F.lit(scans)) == k)
        last = k == scans - 1
        carried = [*keep, "__all", *([] if last or text in keep else [text])]
        out = _scan(out, [tuple(r) for r in part.collect()], carried, text)
        out = out.withColumn("__all", F.concat("__all", "__hits")).drop("__hits")
    return out.select(*[F.col(f"`{c}`") for c in keep], "n_words", F.sort_array("__all").alias("hits"))


def hit_words(hits: Column) -> Column:
    """Number of words inside any hit; overlapping hits count once."""
    ranges = F.array_sort(F.transform(hits, lambda h: F.struct(h["first_word"].alias("a"), h["last_word"].alias("b"))))
    start = F.struct(F.lit(-1).alias("to"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(ranges, start, lambda s, r: F.struct(
        F.greatest(s["to"], r["b"]).alias("to"),
        (s["n"] + F.greatest(r["b"] - F.greatest(s["to"] + 1, r["a"]) + 1, F.lit(0))).alias("n")), lambda s: s["n"])


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """A document is contaminated if a twentieth of its words or more lie in benchmark passages."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, those in benchmark passages, the items they come from, and the verdict."""
    found = find_passages(read_source(spark, tables_dir, "documents"), read_source(spark, tables_dir, "benchmark"), ["doc_id"])
    items = F.array_sort(F.array_distinct(F.transform("hits", lambda h: h["item_id"].cast("string"))))
    found = found.select("doc_id", "n_words", hit_words(F.col("hits")).alias("n_hit"), items.alias("items"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"))
