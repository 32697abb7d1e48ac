"""Row keys and reproducible per-row draws, as Spark column expressions.

``hash_key`` gives every dimension and fact row a stable SHA-256 key. Each part is
written as ``<character count>:<value>`` (or ``-`` for NULL) before hashing, so
``('1', '23')`` and ``('12', '3')`` differ and a NULL part still yields a key.

``keyed_draw`` replaces unseeded ``rand()``: the draw depends only on a seed, a
salt and the row's key, so results are the same for any partitioning, on any
re-run, and can be recomputed outside Spark.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42
TWO_POW_31 = 2**31
TWO_POW_32 = 2**32


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def encode_part(c: Column | str) -> Column:
    """One key part as ``<length>:<value>``, or ``-`` when it is NULL."""
    s = _as_col(c).cast("string")
    return F.when(s.isNull(), F.lit("-")).otherwise(F.concat(F.length(s).cast("string"), F.lit(":"), s))


def hash_key(*parts: Column | str) -> Column:
    """Lower-case hex SHA-256 of the length-prefixed, NULL-safe encoding of ``parts``."""
    if not parts:
        raise ValueError("hash_key needs at least one part")
    return F.sha2(F.concat(*[encode_part(p) for p in parts]), 256)


def encoded_parts(*parts: Column | str) -> Column:
    """The string :func:`hash_key` hashes: parts encoded and concatenated in order.

    Encodings concatenate, so a key can be built from a prefix computed once and a
    suffix computed once (``sha2(concat(prefix, suffix), 256)``) when one side of a
    join repeats.
    """
    return F.concat(*[encode_part(p) for p in parts])


def keyed_draw(salt: str, key: Column | str, seed: int = DEFAULT_SEED) -> Column:
    """Integer in [0, 2^32): the first 8 hex digits of md5('<seed>|<salt>|<key>')."""
    text = F.concat(F.lit(f"{seed}|{salt}|"), _as_col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def draw_floor(h: Column, n: int) -> Column:
    """``floor(u * n)`` for ``u = h / 2^32``, computed exactly in integers."""
    return F.shiftright(h * F.lit(n), 32)


def draw_round(h: Column, n: int) -> Column:
    """``round(u * n)`` (half up) for ``u = h / 2^32``, computed exactly in integers."""
    return F.shiftright(h * F.lit(n) + F.lit(TWO_POW_31), 32)


def draw_flag(h: Column, threshold_num: int = 1, threshold_den: int = 2,
              true_val: int = 1, false_val: int = 0) -> Column:
    """``true_val`` when ``u > threshold_num / threshold_den``, else ``false_val``."""
    return F.when(h * F.lit(threshold_den) > F.lit(threshold_num * TWO_POW_32), F.lit(true_val)).otherwise(
        F.lit(false_val))


def hash_key_sql(*parts: str) -> str:
    """The :func:`hash_key` of SQL column expressions, as SQL text (Spark or DuckDB dialect)."""
    enc = [f"CASE WHEN {p} IS NULL THEN '-' ELSE CAST(length(CAST({p} AS VARCHAR)) AS VARCHAR) || ':' || "
           f"CAST({p} AS VARCHAR) END" for p in parts]
    return "sha256(" + " || ".join(enc) + ")"
