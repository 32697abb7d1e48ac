"""Keep one row per key.

Both operators are plain aggregations (``min``/``max`` of a struct), not windows, so
Spark combines rows map-side before the shuffle: a key that holds a third of the
table still sends at most one row per input partition across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ROW = "__row"


def _ordered_struct(df: DataFrame, keys: Sequence[str], order: Sequence[str], nulls_last_flags: bool) -> tuple:
    rest = [c for c in df.columns if c not in keys and c not in order]
    fields = []
    for i, c in enumerate(list(order) + rest):
        if nulls_last_flags:
            fields.append(F.col(c).isNull().alias(f"__n{i}"))
        fields.append(F.col(c).alias(f"__v{i}"))
    names = list(order) + rest
    return F.struct(*fields), names


def keep_smallest(df: DataFrame, keys: Sequence[str], order: Sequence[str] = ()) -> DataFrame:
    """One row per ``keys``: the smallest by ``order`` ascending with NULLs last.

    Remaining columns break ties the same way, so the result does not depend on
    partitioning. Strings compare in code-point order. Column order is kept.
    """
    packed, names = _ordered_struct(df, keys, order, nulls_last_flags=True)
    agg = df.groupBy(*keys).agg(F.min(packed).alias(_ROW))
    out = agg.select(*keys, *[F.col(f"{_ROW}.__v{i}").alias(n) for i, n in enumerate(names)])
    return out.select(*df.columns)


def keep_latest(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the greatest by ``order`` descending (NULLs lowest).

    Remaining columns break ties, so the choice is deterministic.
    """
    packed, names = _ordered_struct(df, keys, order, nulls_last_flags=False)
    agg = df.groupBy(*keys).agg(F.max(packed).alias(_ROW))
    out = agg.select(*keys, *[F.col(f"{_ROW}.__v{i}").alias(n) for i, n in enumerate(names)])
    return out.select(*df.columns)


def drop_redelivered(df: DataFrame) -> DataFrame:
    """One row per event where rows sharing an event key are identical copies.

    A whole-row ``distinct`` is a hash aggregation without a sort, unlike keeping the
    first row per key.
    """
    return df.distinct()
