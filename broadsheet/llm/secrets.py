"""Finding credentials in text: fixed patterns, and windows of high Shannon entropy.

Everything here is built from Spark's own functions. Positions count code points from 0
and ends are exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.sources.tables import read_source

# Patterns of the fixed kinds, in the order in which spans at one position are listed.
# The number is the group whose length decides whether a match counts, with the least length.
PATTERNS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
KINDS = (*PATTERNS, "entropy")

#: Candidate strings for the entropy test: long runs of key characters with a digit among them.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
#: Least entropy, in bits per character, of a window by its string's character class. Of random
#: strings of 20 characters with one case or both, about one in a hundred has less.
CLASS_BITS = {
    "^([0-9a-f]+|[0-9A-F]+)$": 3.0,
    "^[A-Z0-9]+$": 3.3,
    "^[a-z0-9]+$": 3.4,
    "^(?=.*[a-z])(?=.*[A-Z])": 3.6,
}
#: The same for strings of one case with signs among them, which are often words joined by hyphens.
JOINED_BITS = 3.9
#: Candidates that are no secrets: UUIDs, dates with words, web and file paths, placeholders.
ALLOWED = (
    r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}",
    r"^[a-z0-9_-]*(/[a-z0-9_-]*){2,}$",
    r"(?i)example|placeholder|x{6}|0{8}|12345678",
)

SPAN = "struct<start:int,kind:int,end:int>"


def _spans(text: Column, pattern: str, group: int, least: int, kind: int) -> Column:
    """Spans of the pattern's leftmost non-overlapping matches whose group is long enough.

    The pieces between matches and the matches themselves add up to the positions.
    """
    regex = F.lit(pattern)
    hits = F.regexp_extract_all(text, regex, F.lit(0))
    deciding = F.regexp_extract_all(text, regex, F.lit(group))
    gaps = F.split(text, pattern, -1)
    lengths = F.zip_with(F.zip_with(hits, deciding, lambda h, d: F.struct(F.length(h).alias("hit"), F.length(d).alias("deciding"))),
                         gaps, lambda h, g: F.struct(h["hit"].alias("hit"), h["deciding"].alias("deciding"), F.length(g).alias("gap")))
    lengths = F.filter(lengths, lambda x: x["hit"].isNotNull())  # the piece after the last match
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("found"))

    def step(state: Column, x: Column) -> Column:
        begin = state["at"] + x["gap"]
        end = begin + x["hit"]
        span = F.array(F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(x["deciding"] >= least, F.concat(state["found"], span))
                        .otherwise(state["found"]).alias("found"))

    none = F.array().cast(f"array<{SPAN}>")
    return F.when(F.regexp_like(text, regex), F.aggregate(lengths, start, step, lambda s: s["found"])).otherwise(none)


def highest_entropy(string: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits per character, of any window of the string.

    With n the count of a character in the window, entropy is log2(w) - sum(n log2 n) / w.
    The sum is kept from window to window: only the counts of the character that leaves and
    the one that enters change. A string shorter than the window is one window.
    """
    def part(n: Column) -> Column:
        return F.when(n > 1, n * F.log2(n)).otherwise(F.lit(0.0))

    def count(within: Column, char: Column) -> Column:
        return F.length(within) - F.length(F.replace(within, char, F.lit("")))

    width = F.least(F.length(string), F.lit(window))
    head = F.substring(string, 1, window)
    total = F.aggregate(F.array_distinct(F.split(head, "")), F.lit(0.0), lambda s, c: s + part(count(head, c)))
    # The string is cut into characters once; the window moves along with the sum.
    entering = F.slice(F.split(string, ""), F.lit(window + 1), F.greatest(F.length(string) - window, F.lit(0)))

    def move(state: Column, enters: Column) -> Column:
        within = state["within"]
        leaves = F.substring(within, 1, 1)
        n, m = count(within, leaves), count(within, enters)
        now = F.when(leaves == enters, state["sum"]).otherwise(
            state["sum"] - part(n) + part(n - 1) - part(m) + part(m + 1))
        return F.struct(now.alias("sum"), F.least(state["least"], now).alias("least"),
                        F.concat(F.substring(within, 2, window), enters).alias("within"))

    start = F.struct(total.alias("sum"), total.alias("least"), head.alias("within"))
    return F.log2(width) - F.aggregate(entering, start, move, lambda s: s["least"]) / width


def is_high_entropy(string: Column, allowed: tuple[str, ...] = ALLOWED) -> Column:
    """Whether a candidate string has a window of high entropy for its class and isn't allow-listed."""
    bits = F.coalesce(*(F.when(F.regexp_like(string, F.lit(k)), b) for k, b in CLASS_BITS.items()), F.lit(JOINED_BITS))
    listed = F.lit(False)
    for pattern in allowed:
        listed = listed | F.regexp_like(string, F.lit(pattern))
    return F.when(listed, False).otherwise(highest_entropy(string) >= bits)


def _outside(run: Column, fixed: Column) -> Column:
    """The pieces of a span, a window long or more, that no span of the sorted array ``fixed`` covers."""
    def piece(start: Column, end: Column) -> Column:
        return F.struct(start.alias("start"), run["kind"].alias("kind"), end.alias("end"))

    def step(state: Column, b: Column) -> Column:
        return F.struct(F.greatest(state["at"], b["end"]).alias("at"), F.when(
            b["start"] - state["at"] >= WINDOW, F.concat(state["found"], F.array(piece(state["at"], b["start"]))))
            .otherwise(state["found"]).alias("found"))

    within = F.filter(fixed, lambda b: (b["start"] < run["end"]) & (run["start"] < b["end"]))
    start = F.struct(run["start"].alias("at"), F.array().cast(f"array<{SPAN}>").alias("found"))
    return F.aggregate(F.concat(within, F.array(piece(run["end"], run["end"]))), start, step, lambda s: s["found"])


def find_secrets(docs: DataFrame, text: str = "text", allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """``docs`` with the spans of its secrets: ``base_spans`` (fixed patterns) and ``spans`` (all).

    Spans are sorted arrays of (start, kind, end), where kind indexes :data:`KINDS`. Spans of
    fixed patterns are cut out of high-entropy strings, and each piece left is tested. A null or
    empty text has none. Columns with these two names are replaced; repeated rows stay.
    """
    words = F.coalesce(F.col(text), F.lit(""))
    found = [_spans(words, *PATTERNS[k], i) for i, k in enumerate(PATTERNS)]
    docs = docs.withColumn("base_spans", F.sort_array(F.concat(*found)))
    docs = docs.withColumn("spans", _spans(words, CANDIDATE, 0, WINDOW, len(PATTERNS)))
    pieces = F.flatten(F.transform("spans", lambda s: _outside(s, F.col("base_spans"))))
    keys = F.filter(pieces, lambda s: is_high_entropy(F.substr(words, s["start"] + 1, s["end"] - s["start"]), allowed))
    return docs.withColumn("spans", F.when(F.size("spans") == 0, F.col("base_spans")).otherwise(
        F.sort_array(F.concat("base_spans", keys))))


def mask_secrets(docs: DataFrame, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in its text replaced by ``mask``; overlapping spans become one mask.

    Null and empty texts and all other columns, whatever their names, stay as they are.
    """
    found = find_secrets(docs.select(F.struct("*").alias("__row"), F.col(text).alias("__text")), "__text")
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, s: Column) -> Column:
        piece = F.substr(F.col("__text"), state["at"] + 1, F.greatest(s["start"] - state["at"], F.lit(0)))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"),
                        F.when(s["start"] >= state["at"], F.concat(state["out"], piece, F.lit(mask)))
                        .otherwise(state["out"]).alias("out"))

    clean = F.aggregate("spans", start, step, lambda s: F.concat(s["out"], F.substr(F.col("__text"), s["at"] + 1)))
    masked = F.when(F.size("spans") > 0, clean).otherwise(F.col("__text"))
    return found.select(*(masked.alias(c) if c == text else F.col(f"__row.`{c}`") for c in docs.columns))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def secrets_by_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many secrets of each fixed kind it holds, a digest of them, and all spans."""
    found = find_secrets(read_source(spark, tables_dir, "documents").select("doc_id", "text"))
    kinds = F.transform("base_spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{k}") for i, k in enumerate(PATTERNS)]
    return found.select("doc_id", *counts, F.sha2(spans_text(F.col("base_spans")), 256).alias("base_sha256"),
                        spans_text(F.col("spans")).alias("spans"))
