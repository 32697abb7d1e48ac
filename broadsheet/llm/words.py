"""Vectorised splitting and hashing of words over Arrow text columns.

Python operators of this package see a text column as one run of UTF-8 bytes with row
offsets. Words are found and hashed for all rows at once, so no Python loop runs per word.
Columns are handled in chunks of a few megabytes to keep a worker's memory flat whatever
the batch size; a single longer text is a chunk of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

CHUNK_BYTES, CHUNK_ROWS = 2 << 20, 50_000

_random = np.random.Generator(np.random.PCG64(20240131))
_BYTE_VALUE = _random.integers(1, 2**63, 256, dtype=np.uint64)
_FOLDED_VALUE = _BYTE_VALUE.copy()
_FOLDED_VALUE[65:91] = _BYTE_VALUE[97:123]
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

#: The characters that separate words: blank, and tab to carriage return.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[32, 9, 10, 11, 12, 13]] = True


class Chunk(NamedTuple):
    """Some rows of a text column: their index range, bytes, and row offsets into the bytes."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words in text order: byte range, row (within the chunk) and 64-bit hash of each."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    hash: np.ndarray


def chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """The column's rows in order, a few megabytes at a time; a null text counts as empty."""
    if not len(column):
        return
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        last = min(last, first + CHUNK_ROWS)
        yield Chunk(first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all bits depend on all bits (one to one)."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _power(n: int) -> list[np.ndarray]:
    if len(_powers[0]) <= n:
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(max(n + 1, CHUNK_BYTES + 1), base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers


def prefix_sums(data: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """Running polynomial sums; :func:`range_hash` turns two of them into the hash of the bytes between."""
    out = np.zeros(len(data) + 1, np.uint64)
    values = (_FOLDED_VALUE if fold_case else _BYTE_VALUE)[data]
    values *= _power(len(data))[0][:len(data)]
    np.cumsum(values, out=out[1:])
    return out


def range_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the byte ranges, equal for equal bytes wherever they stand."""
    return mix((sums[end] - sums[start]) * _power(len(sums))[1][start])


def hash_bytes(piece: bytes) -> int:
    """The hash that :func:`range_hash` gives these bytes."""
    sums = prefix_sums(np.frombuffer(piece, np.uint8))
    return int(range_hash(sums, np.array([0]), np.array([len(piece)]))[0])


def find_words(chunk: Chunk, separator: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte range and row of every maximal run of non-separator bytes; no word crosses a row's end."""
    inside = ~separator[chunk.data]
    n = len(inside)
    edge = np.zeros(n + 1, bool)
    edge[chunk.offsets] = True
    before = np.empty(n, bool)
    before[:1], before[1:] = False, inside[:-1]
    after = np.empty(n, bool)
    after[-1:], after[:-1] = False, inside[1:]
    start = np.flatnonzero(inside & (~before | edge[:-1]))
    end = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return start, end, np.searchsorted(chunk.offsets, start, "right") - 1


def hash_words(chunk: Chunk, fold_case: bool = True) -> Words:
    """The chunk's words with their hashes; ``fold_case`` treats A-Z as a-z."""
    start, end, row = find_words(chunk)
    return Words(start, end, row, range_hash(prefix_sums(chunk.data, fold_case), start, end))


def first_of_row(row: np.ndarray, rows: int) -> np.ndarray:
    """Where each row's words begin in a list sorted by row (``rows + 1`` positions)."""
    return np.searchsorted(row, np.arange(rows + 1))


def pack_numbers(numbers: np.ndarray, width: int = 4) -> bytes:
    """The lowest bytes of all numbers, then the second lowest, up to ``width``: they compress well."""
    return np.ascontiguousarray(numbers.astype("<u8")).view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def unpack_numbers(data: bytes, width: int = 4) -> np.ndarray:
    """The numbers that :func:`pack_numbers` packed, as unsigned 64-bit integers."""
    out = np.zeros((len(data) // width, 8), np.uint8)
    out[:, :width] = np.frombuffer(data, np.uint8).reshape(width, -1).T
    return out.view("<u8").ravel()


def add_columns(docs: DataFrame, text: str, compute: Callable[[], Callable[[pa.Array], list]],
                fields: list[tuple[str, str]], keep: list[str]) -> DataFrame:
    """``keep`` columns of ``docs`` with columns computed from its text column, batch by batch.

    ``compute`` is called once in each task and returns the function of a batch's text
    column. New columns take the place of kept ones with the same name.
    """
    names = {name for name, _ in fields}
    keep = [c for c in keep if c not in names]
    added = T.StructType([T.StructField(name, T._parse_datatype_string(kind)) for name, kind in fields])
    schema = T.StructType([docs.schema[c] for c in keep] + added.fields)
    inner = [f"c{i}" for i in range(len(keep))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        function, out = compute(), to_arrow_schema(schema)
        for batch in batches:
            new = function(batch.column(len(keep)))
            columns = [*batch.columns[:len(keep)], *new]
            yield pa.RecordBatch.from_arrays(
                [c if isinstance(c, pa.Array) and c.type == f.type else
                 c.cast(f.type) if isinstance(c, pa.Array) else pa.array(c, f.type)
                 for c, f in zip(columns, out)], schema=pa.schema([f.with_nullable(True) for f in out]))

    columns = [docs[f"`{c}`"].alias(i) for c, i in zip(keep, inner)] + [docs[f"`{text}`"].cast("string").alias("text")]
    return docs.select(*columns).mapInArrow(run, schema)
