"""A quality score for documents, learnt from pairs in which one document is preferred.

The Bradley-Terry model gives each document a strength, here a weighted sum of features of
its text, and takes the chance that one is preferred to another as the logistic function of
the difference. Its weights are fitted by logistic loss on feature differences between every
labelled good and every labelled bad document. Documents are accepted above a quantile of the
scores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.llm import words
from broadsheet.llm.storage import stored
from broadsheet.sources.tables import read_source

FEATURES = ("log_words", "word_length", "upper", "digits", "symbols", "stops", "bars", "lines", "marked_words",
            "shouted_words", "lone_symbols", "distinct_words", "commonest_word", "repeated_pairs", "long_words")
#: What all pairs together weigh against the penalty on large weights.
PAIRS_WEIGHT = 60_000
#: Steps of strength that the fit tells apart when it compares documents.
LEVELS = 1024
ACCEPT = 0.7


def _byte_class(characters: str) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(characters.encode())] = True
    return out


_UPPER = _byte_class("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_LOWER = _byte_class("abcdefghijklmnopqrstuvwxyz") | (np.arange(256) >= 128)
_DIGIT = _byte_class("0123456789")
_STOP = _byte_class(".,;:?'")
_BAR = _byte_class("|\t")
_SYMBOL = ~(_UPPER | _LOWER | _DIGIT | _STOP | _BAR | words.IS_SPACE)
_LINE = _byte_class("\n")


def text_features(column: pa.Array) -> list[np.ndarray]:
    """:data:`FEATURES` of every text as an array of float32 lists; an empty text has all at 0."""
    out = np.zeros((len(column), len(FEATURES)), np.float32)
    for chunk in words.chunks(column):
        rows = chunk.last - chunk.first
        data, at = chunk.data, chunk.offsets

        def in_rows(kind: np.ndarray) -> np.ndarray:
            sums = np.concatenate([[0], np.cumsum(kind[data], dtype=np.int64)])
            return np.diff(sums[at])

        found = words.hash_words(chunk)
        n = np.bincount(found.row, minlength=rows)
        one = np.maximum(n, 1)

        def in_words(kind: np.ndarray) -> np.ndarray:
            sums = np.concatenate([[0], np.cumsum(kind[data], dtype=np.int64)])
            return sums[found.end] - sums[found.start]

        def share(of: np.ndarray) -> np.ndarray:
            return np.bincount(found.row[of], minlength=rows) / one

        length = found.end - found.start
        letters, symbols, upper = in_words(_UPPER | _LOWER), in_words(_SYMBOL), in_words(_UPPER)
        size = np.maximum(np.diff(at), 1)

        def repeats(key: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """Distinct keys per row, and the count of the most frequent one."""
            if not len(key):
                return np.zeros(rows), np.zeros(rows)
            order = np.lexsort((key, row))
            k, r = key[order], row[order]
            new = np.flatnonzero(np.concatenate([[True], (k[1:] != k[:-1]) | (r[1:] != r[:-1])]))
            most = np.zeros(rows)
            np.maximum.at(most, r[new], np.diff(np.append(new, len(k))))
            return np.bincount(r[new], minlength=rows), most

        distinct, most = repeats(found.hash, found.row)
        same = found.row[1:] == found.row[:-1]
        pair = (found.hash[:-1] * np.uint64(3) + found.hash[1:])[same]
        pairs, _ = repeats(pair, found.row[1:][same])
        out[chunk.first:chunk.last] = np.column_stack([
            np.log1p(n), np.bincount(found.row, length, minlength=rows) / one / 10, in_rows(_UPPER) / size,
            in_rows(_DIGIT) / size, in_rows(_SYMBOL) / size, in_rows(_STOP) / size, in_rows(_BAR) / size,
            in_rows(_LINE) / one, share((letters > 0) & (symbols > 1)), share((letters > 1) & (upper == letters)),
            share((letters == 0)), np.log(np.maximum(distinct, 1) / one), most / one,
            1 - np.maximum(pairs, 1) / np.maximum(n - 1, 1), share(length > 25)]) * (n > 0)[:, None]
    return [pa.FixedSizeListArray.from_arrays(pa.array(out.ravel()), len(FEATURES))]


class QualityModel:
    """Weights of a document's strength, and the strength from which documents are accepted."""

    def __init__(self, middle: np.ndarray, scale: np.ndarray, weights: np.ndarray, threshold: float = 0.0):
        self.middle, self.scale, self.weights, self.threshold = middle, scale, weights, threshold

    def strength(self, features: Column) -> Column:
        """The weighted sum of the features and their square roots, which tell none from a little."""
        x = [features[i].cast("double") for i in range(len(FEATURES))]
        x += [F.sqrt(F.abs(c)) for c in x]
        parts = zip(x, self.middle.tolist(), self.scale.tolist(), self.weights.tolist())
        return reduce(add, [F.greatest(F.lit(-5.0), F.least(F.lit(5.0), (c - m) / s)) * w for c, m, s, w in parts])

    def score(self, features: Column) -> Column:
        """From 0 to 1, rising with strength, and :data:`ACCEPT` at the threshold."""
        x = self.strength(features) - F.lit(self.threshold) + float(np.log(ACCEPT / (1 - ACCEPT)))
        return 1 / (1 + F.exp(-F.greatest(F.lit(-50.0), F.least(F.lit(50.0), x))))


def _expand(x: np.ndarray) -> np.ndarray:
    return np.hstack([x, np.sqrt(np.abs(x))])


def _total(rows: DataFrame, function: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``function`` of expanded features and ``good`` over all batches; tasks return only their sums."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            x = batch.column("features").flatten().to_numpy().reshape(-1, len(FEATURES)).astype(float)
            part = function(_expand(x), batch.column("good").to_numpy(zero_copy_only=False).astype(bool))
            total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])
    return sum(np.frombuffer(r["total"]) for r in rows.select("features", "good").mapInArrow(run, "total binary").collect())


def _fit_weights(rows: DataFrame, middle: np.ndarray, scale: np.ndarray, spread: np.ndarray, penalty: float) -> np.ndarray:
    """Newton steps on the loss of all pairs of a good and a bad document.

    A pair's loss depends on its two strengths only. So documents are summed by level of strength, and
    levels are compared instead of documents: the work grows with the documents, not with their pairs.
    ``spread`` is the features' covariance.
    """
    size = len(middle)
    weights = np.zeros(size)
    for _ in range(25):
        # Levels cover eight deviations, and stay the same in the last steps, so that these settle.
        reach = 2.0 ** np.ceil(np.log2(8 * np.sqrt(max(weights / scale @ spread @ (weights / scale), 0)) + 1))

        def levels(x, good, weights=weights, reach=reach):
            z = np.clip((x - middle) / scale, -5, 5)
            level = np.clip((z @ weights / reach + 1) / 2 * LEVELS, 0, LEVELS - 1).astype(int)
            return z, level + LEVELS * good

        def sums(x, good, levels=levels):
            z, level = levels(x, good)
            return np.concatenate([np.bincount(level, c, 2 * LEVELS) for c in [np.ones(len(z)), *z.T]])

        found = _total(rows, sums).reshape(1 + size, 2, LEVELS)
        (n_bad, n_good), (bad, good) = found[0], found[1:].transpose(1, 2, 0)
        strength = found[1:].transpose(1, 2, 0) @ weights / np.maximum(found[0], 1)
        weight = PAIRS_WEIGHT / (n_bad.sum() * n_good.sum())
        wrong = weight / (1 + np.exp(np.clip(strength[1][:, None] - strength[0], -30, 30)))
        curved = wrong * (1 - wrong / weight)
        slope = (wrong @ n_bad) @ good - (n_good @ wrong) @ bad - penalty * weights
        bend = np.concatenate([n_good @ curved, curved @ n_bad])

        def squares(x, good, levels=levels, bend=bend):
            z, level = levels(x, good)
            return ((z * bend[level][:, None]).T @ z).ravel()

        across = good.T @ curved @ bad
        curve = _total(rows, squares).reshape(size, size) - across - across.T + penalty * np.eye(size)
        step = np.linalg.solve(curve, slope)
        weights = weights + step
        if np.abs(step).max() < 2e-3:
            break
    return weights.round(6)  # the order in which tasks are summed shows only in later digits


def _between(values: DataFrame, below: int, rows: int, error: float = 1e-3) -> float:
    """Half way between the ``below``-th smallest ``strength`` and the next, so that neither side touches it."""
    ranks = [max((below - 1) / rows - 2 * error, 0.0), min((below + 1) / rows + 2 * error, 1.0)]
    first, last = values.approxQuantile("strength", ranks, error)
    before = values.filter(F.col("strength") < first).count()
    near = values.filter(F.col("strength").between(first, last)).groupBy("strength").count().orderBy("strength").collect()
    up_to = before + np.cumsum([r["count"] for r in near])
    return sum(near[np.searchsorted(up_to, rank)]["strength"] for rank in (below, below + 1)) / 2


def fit(rows: DataFrame, penalty: float = 1.0) -> QualityModel:
    """Fit on all rows of ``features`` and ``good``, read several times, by comparing each good with each bad one.

    The threshold is the quantile of the documents' strengths below which their share of
    bad ones lies. With one class only, every document is as likely as that class.
    """
    found = _total(rows, lambda x, good: np.concatenate([[len(x), good.sum()], x.sum(0), (x.T @ x).ravel()]))
    size = 2 * len(FEATURES)
    n, n_good = (int(found[0]), int(found[1])) if np.ndim(found) else (0, 0)
    if n_good in (0, n):
        return QualityModel(np.zeros(size), np.ones(size), np.zeros(size), 0.0 if n_good == n else np.inf)
    middle = (found[2:2 + size] / n).round(9)
    spread = found[2 + size:].reshape(size, size) / n - np.outer(middle, middle)
    scale = np.maximum(np.sqrt(np.maximum(spread.diagonal(), 0)), 1e-3).round(9)
    model = QualityModel(middle, scale, _fit_weights(rows, middle, scale, spread, penalty))
    model.threshold = _between(rows.select(model.strength(F.col("features")).alias("strength")), n - n_good, n)
    return model


def with_features(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """``keep`` columns of ``docs`` and the ``features`` of its text."""
    return words.add_columns(docs, text, lambda: text_features, [("features", "array<float>")], keep)


def learn_from_features(features: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on all labelled documents in a training fold, given the ``features`` of documents by ``doc_id``.

    ``labels`` has ``doc_id``, ``held_out`` and ``quality`` (1 good, 0 bad; others are ignored).
    """
    known = labels.filter("quality in (0, 1) and not held_out").select("doc_id", (F.col("quality") == 1).alias("good"))
    return fit(stored(features.join(known, "doc_id").select("features", "good"), "labelled-features"))


def learn(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """:func:`learn_from_features` of the documents' texts."""
    return learn_from_features(with_features(docs, ["doc_id"]), labels)


def add_score(docs: DataFrame, model: QualityModel, keep: list[str], text: str = "text") -> DataFrame:
    """``keep`` columns of ``docs`` with the ``score`` of its text; null and empty texts are scored alike."""
    found = words.add_columns(docs, text, lambda: text_features, [("score", "array<float>")], keep)
    return found.withColumn("score", model.score(F.col("score")))


def held_out(key: str = "doc_id", parts: int = 4, part: int = 2):
    """Whether a row belongs to the fold that no fit may see, by a checksum of its key."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % parts == part, F.lit(False))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: a quality score from 0 to 1, and whether it is accepted."""
    docs = read_source(spark, tables_dir, "documents").select("doc_id", "text")
    features = stored(with_features(docs, ["doc_id"]), "text-features")
    model = learn_from_features(features, read_source(spark, tables_dir, "labels").withColumn("held_out", held_out()))
    scored = features.select("doc_id", model.score(F.col("features")).alias("score"))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= ACCEPT).cast("int").alias("predicted"))
